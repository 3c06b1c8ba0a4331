-- uses: sale_lines, archive
WITH running AS (
    SELECT employee_id, year_month, e.store_id, count(*) AS transaction_count,
           count(*) FILTER (refund_flag = 1) / count(*) AS refunds,
           count(*) FILTER (void_flag = 1) / count(*) AS voids,
           count(*) FILTER (override_flag = 1) / count(*) AS overrides
    FROM sale_lines JOIN employee_master e USING (employee_id)
    WHERE e.store_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT r.employee_id, r.year_month, r.store_id, r.transaction_count,
           (max(refunds) - avg(refund_rate)) / greatest(stddev_samp(refund_rate), 1e-6)
               AS refund_rate_zscore,
           (max(voids) - avg(void_rate)) / greatest(stddev_samp(void_rate), 1e-6)
               AS void_rate_zscore,
           (max(overrides) - avg(override_rate)) / greatest(stddev_samp(override_rate), 1e-6)
               AS override_rate_zscore
    FROM running r LEFT JOIN archive USING (store_id)
    GROUP BY ALL
)
SELECT *, greatest(0, abs(refund_rate_zscore), abs(void_rate_zscore), abs(override_rate_zscore))
          > 25e-1 AS is_outlier
FROM scored
