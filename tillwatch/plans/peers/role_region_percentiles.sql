-- uses: archive
WITH placed AS (
    SELECT archive.*, lower(trim(job_role, ' ')) AS peer_role,
           lower(trim(store_region, ' ')) AS peer_region
    FROM archive
    LEFT JOIN employee_master e ON e.employee_id = archive.employee_id
    LEFT JOIN store_master s ON s.store_id = archive.store_id
)
SELECT a.employee_id, a.year_month, a.peer_role, a.peer_region,
       nullif(count(p.employee_id), 0) AS peer_count,
       (sum(sign(a.refund_rate - p.refund_rate) + 1) + 1) / 2 / count(p.refund_rate)
           AS refund_rate_percentile,
       (sum(sign(a.void_rate - p.void_rate) + 1) + 1) / 2 / count(p.void_rate)
           AS void_rate_percentile,
       (sum(sign(a.override_rate - p.override_rate) + 1) + 1) / 2 / count(p.override_rate)
           AS override_rate_percentile
FROM placed a LEFT JOIN placed p USING (peer_role, peer_region, year_month)
GROUP BY ALL
