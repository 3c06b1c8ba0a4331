-- uses: archive
SELECT a.employee_id, a.year_month, a.store_id,
       count(DISTINCT p.employee_id) AS colleague_count,
       CASE WHEN count(p.refund_rate) > 1 THEN (max(a.refund_rate) - avg(p.refund_rate))
            / greatest(stddev_samp(p.refund_rate), 1e-6) END AS refund_rate_zscore,
       CASE WHEN count(p.void_rate) > 1 THEN (max(a.void_rate) - avg(p.void_rate))
            / greatest(stddev_samp(p.void_rate), 1e-6) END AS void_rate_zscore,
       CASE WHEN count(p.override_rate) > 1 THEN (max(a.override_rate) - avg(p.override_rate))
            / greatest(stddev_samp(p.override_rate), 1e-6) END AS override_rate_zscore
FROM archive a
LEFT JOIN archive p ON p.store_id = a.store_id AND p.employee_id <> a.employee_id
GROUP BY ALL
