WITH months AS (
    SELECT pos_terminal_id, store_id, year_month, metric, avg(DISTINCT x) AS metric_value
    FROM features_pos_monthly UNPIVOT (x FOR metric IN (refund_rate, void_rate, override_rate))
    WHERE x >= 0 AND NOT isnan(x)
      AND pos_terminal_id IS NOT NULL AND store_id IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       avg(metric_value) OVER store AS store_mean,
       coalesce(stddev_samp(metric_value) OVER store, 0) AS store_std,
       (metric_value - store_mean) / greatest(store_std, 1e-6) AS zscore
FROM months
WINDOW store AS (PARTITION BY store_id, metric)
QUALIFY abs(zscore) > 25e-1
