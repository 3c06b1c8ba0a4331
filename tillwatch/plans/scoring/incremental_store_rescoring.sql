-- uses: employee_feature_build
WITH compared AS (
    SELECT employee_id, year_month, store_id, transaction_count,
           (refund_rate - avg(refund_rate) OVER store)
               / greatest(stddev_samp(refund_rate) OVER store, 1e-6) AS refund_rate_zscore,
           (void_rate - avg(void_rate) OVER store)
               / greatest(stddev_samp(void_rate) OVER store, 1e-6) AS void_rate_zscore,
           (override_rate - avg(override_rate) OVER store)
               / greatest(stddev_samp(override_rate) OVER store, 1e-6) AS override_rate_zscore,
           if(refund_rate IS NULL, NULL, rank() OVER by_refunds + count(refund_rate) OVER by_refunds)
               / 2 / count(refund_rate) OVER store AS refund_rate_percentile,
           (rank() OVER by_nights + count(*) OVER by_nights) / 2 / count(*) OVER store
               AS time_anomaly
    FROM employee_feature_build
    WINDOW store AS (PARTITION BY store_id),
           by_refunds AS (PARTITION BY store_id ORDER BY refund_rate NULLS LAST),
           by_nights AS (PARTITION BY store_id ORDER BY late_night_txn_pct)
), points AS (
    SELECT *, 10 * if(abs(refund_rate_zscore) > 3, 3, abs(refund_rate_zscore)) AS r,
           20 * if(abs(void_rate_zscore) > 3, 3, abs(void_rate_zscore)) / 3 AS v,
           20 * if(abs(override_rate_zscore) > 3, 3, abs(override_rate_zscore)) / 3 AS o,
           greatest(r, v, o, 10) - 1e-9 AS most
    FROM compared
), touched AS (
    SELECT home.store_id, strftime(max(received_at), '%Y-%m') AS rescored_batch
    FROM pos_transactions JOIN employee_master home USING (employee_id)
    WHERE received_at >= '2024-05-01'
    GROUP BY home.store_id
)
SELECT points.* EXCLUDE (r, v, o, most),
       coalesce(round(r + v + o + 10 + 10 * time_anomaly, 6), 0) AS risk_score,
       CASE WHEN risk_score >= 85 THEN 'High' WHEN risk_score >= 70 THEN 'Moderate'
            WHEN risk_score > 0 THEN 'Monitor' END AS risk_flag,
       CASE WHEN r >= most THEN 'refund' WHEN v >= most THEN 'void'
            WHEN o >= most THEN 'override' ELSE 'cluster' END AS reason_code,
       rescored_batch
FROM points LEFT JOIN touched USING (store_id)
