-- uses: archive
SELECT a.employee_id, a.year_month, a.store_id,
       (max(a.refund_rate) - avg(p.refund_rate)) / greatest(stddev_samp(p.refund_rate), 1e-6)
           AS refund_rate_zscore,
       (max(a.void_rate) - avg(p.void_rate)) / greatest(stddev_samp(p.void_rate), 1e-6)
           AS void_rate_zscore,
       (max(a.override_rate) - avg(p.override_rate)) / greatest(stddev_samp(p.override_rate), 1e-6)
           AS override_rate_zscore
FROM archive a
LEFT JOIN archive p ON p.store_id = a.store_id AND p.month_number <= a.month_number
WHERE a.month_number IS NOT NULL
GROUP BY ALL
