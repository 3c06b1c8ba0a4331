-- uses: peer_statistics
SELECT a.employee_id, a.year_month, a.metric, a.x AS metric_value,
       count(h.x) AS history_count, avg(h.x) AS history_mean, stddev_samp(h.x) AS history_std,
       (a.x - history_mean) / greatest(history_std, 1e-6) AS zscore
FROM peer_statistics a
JOIN peer_statistics h
  ON h.employee_id = a.employee_id AND h.metric = a.metric AND h.month_number < a.month_number
WHERE a.metric IN ('refund_rate', 'void_rate', 'override_rate')
GROUP BY a.employee_id, a.year_month, a.metric, a.x
HAVING history_count >= 6
   AND round(abs(a.x - history_mean) / greatest(history_std, 1e-6), 6) > 25e-1
