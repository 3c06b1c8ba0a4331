-- uses: peer_statistics, metric_quartile_fences
SELECT settings_name, employee_id, year_month, metric, store_id, x AS metric_value, zscore,
       percentile,
       if(abs(zscore) > z_limit, 1, 0) AS outlier_z,
       if(x < q1 - multiplier * (q3 - q1) OR x > q3 + multiplier * (q3 - q1), 1, 0) AS outlier_iqr,
       if(percentile > 95e-2, 1, 0) AS outlier_pct
FROM peer_statistics JOIN metric_quartile_fences USING (metric),
     (VALUES ('default', 25e-1, 15e-1), ('wide', 35e-1, 3e0))
         AS runs (settings_name, z_limit, multiplier)
WHERE outlier_z + outlier_iqr + outlier_pct > 0
