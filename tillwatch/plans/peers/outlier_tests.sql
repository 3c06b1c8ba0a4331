-- One row per employee-month and metric, with the outcome of the three outlier rules.
-- uses: peer_statistics, metric_quartile_fences
SELECT employee_id, year_month, store_id, metric,
       if(abs(zscore) > 25e-1, 1, 0) AS z,
       if(x < lower_fence OR x > upper_fence, 1, 0) AS iqr,
       if(percentile > 95e-2, 1, 0) AS pct
FROM peer_statistics JOIN metric_quartile_fences USING (metric)
