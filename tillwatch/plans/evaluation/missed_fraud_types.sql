-- uses: baseline_scores
WITH kinds AS (
    SELECT DISTINCT employee_id, fraud_type
    FROM anomaly_employees
    WHERE ground_truth = 1 AND fraud_type IS NOT NULL
)
SELECT fraud_type,
       count(*) FILTER (score < 85) AS missed_rows,
       count(DISTINCT employee_id) FILTER (score < 85) AS missed_employees,
       count(*) AS positive_rows
FROM baseline_scores JOIN kinds USING (employee_id)
GROUP BY fraud_type
HAVING missed_rows > 0
