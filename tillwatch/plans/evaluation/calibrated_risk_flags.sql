-- uses: baseline_scores, best_threshold
SELECT employee_id, year_month, score AS risk_score, threshold,
       nullif(band, 'Unscored') AS default_flag,
       CASE WHEN score >= threshold THEN 'High' WHEN score < threshold THEN 'Monitor'
            ELSE default_flag END AS risk_flag
FROM (SELECT *, (SELECT threshold FROM best_threshold) AS threshold FROM baseline_scores)
