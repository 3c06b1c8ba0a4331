-- The baseline scores, each marked positive if its employee has a confirmed case.
-- uses: baseline_scores
SELECT *, EXISTS (
           FROM anomaly_employees c WHERE c.employee_id = s.employee_id AND ground_truth = 1
       ) AS positive
FROM baseline_scores s
