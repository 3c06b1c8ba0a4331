-- uses: monthly_measures
WITH rates AS (
    SELECT employee_id, year_month, store_id, transaction_count,
           refund_count / transaction_count AS refund_rate
    FROM monthly_measures JOIN employee_master USING (employee_id)
    WHERE store_id IS NOT NULL
)
SELECT *,
       avg(refund_rate) OVER store AS store_mean,
       coalesce(stddev_samp(refund_rate) OVER store, 0) AS store_std,
       (refund_rate - store_mean) / greatest(store_std, 1e-6) AS zscore
FROM rates
WINDOW store AS (PARTITION BY store_id)
QUALIFY abs(zscore) > 25e-1
