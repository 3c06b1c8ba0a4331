-- Each employee-month's components, and its score and band with cluster risk held neutral.
-- uses: peer_comparisons
SELECT employee_id, year_month, store_id,
       if(abs(refund_rate_zscore) > 3, 3, abs(refund_rate_zscore)) / 3 AS r,
       if(abs(void_rate_zscore) > 3, 3, abs(void_rate_zscore)) / 3 AS v,
       if(abs(override_rate_zscore) > 3, 3, abs(override_rate_zscore)) / 3 AS o,
       time_anomaly AS t,
       coalesce(round(30 * r + 20 * v + 20 * o + 10 * t + 10, 6), 0) AS score,
       CASE WHEN score = 0 THEN 'Unscored' WHEN score < 70 THEN 'Monitor'
            WHEN score < 85 THEN 'Moderate' ELSE 'High' END AS band
FROM peer_comparisons
