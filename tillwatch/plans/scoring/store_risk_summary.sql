-- uses: baseline_scores, terminal_risk_scores
SELECT store_id, year_month,
       count(score) AS employee_count,
       count(*) FILTER (band = 'Moderate') AS moderate_count,
       count(*) FILTER (band = 'High') AS high_count,
       avg(score) AS mean_employee_score,
       count(DISTINCT pos_terminal_id) AS terminal_count,
       max(risk_score) AS max_terminal_score
FROM (FROM baseline_scores UNION ALL BY NAME FROM terminal_risk_scores)
WHERE store_id IS NOT NULL AND year_month IS NOT NULL
GROUP BY ALL
