-- uses: baseline_scores
SELECT employee_id, year_month, store_id,
       30 * r AS refund_points, 20 * v AS void_points, 20 * o AS override_points,
       10::DOUBLE AS cluster_points, 10 * t AS time_points,
       score AS risk_score,
       nullif(band, 'Unscored') AS risk_flag,
       CASE WHEN refund_points >= most THEN 'refund' WHEN void_points >= most THEN 'void'
            WHEN override_points >= most THEN 'override' ELSE 'cluster' END AS reason_code
FROM (SELECT *, greatest(30 * r, 20 * v, 20 * o, 10) - 1e-9 AS most FROM baseline_scores)
