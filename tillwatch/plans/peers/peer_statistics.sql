-- One row per employee-month and metric, compared with all months of the store.
-- uses: archive
WITH metric_values AS (
    SELECT employee_id, year_month, month_number, store_id, metric, x
    FROM archive UNPIVOT INCLUDE NULLS (x FOR metric IN (
        refund_rate, void_rate, override_rate, avg_discount_pct, cash_rate, no_receipt_refund_rate,
        late_night_txn_pct
    ))
)
SELECT *,
       coalesce(avg(x) OVER store, 0) AS store_mean,
       coalesce(stddev_samp(x) OVER store, 0) AS store_std,
       (x - store_mean) / greatest(store_std, 1e-6) AS zscore,
       CASE WHEN x IS NOT NULL THEN
           (rank() OVER (store ORDER BY x)
            + (count(*) OVER (PARTITION BY store_id, metric, x) - 1) / 2)
           / count(x) OVER store
       END AS percentile
FROM metric_values
WHERE store_id IS NOT NULL
WINDOW store AS (PARTITION BY store_id, metric)
UNION ALL BY NAME
SELECT * FROM metric_values WHERE store_id IS NULL
