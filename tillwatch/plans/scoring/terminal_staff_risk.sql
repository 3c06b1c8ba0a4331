-- uses: baseline_scores, sale_lines
WITH suspects AS (SELECT DISTINCT employee_id AS suspect FROM baseline_scores WHERE score >= 85)
SELECT pos_terminal_id, year_month,
       count(DISTINCT employee_id) AS employee_count,
       count(DISTINCT suspect) / greatest(employee_count, 1) AS high_risk_employee_ratio,
       40 * high_risk_employee_ratio + 20 * (
           count(*) FILTER (refund_flag = 1) + count(*) FILTER (void_flag = 1)
           + count(*) FILTER (override_flag = 1)
       ) / count(*) AS risk_score
FROM sale_lines LEFT JOIN suspects ON suspect = employee_id
WHERE pos_terminal_id IS NOT NULL AND transaction_timestamp IS NOT NULL
GROUP BY pos_terminal_id, year_month
