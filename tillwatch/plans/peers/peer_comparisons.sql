-- uses: peer_statistics
SELECT * EXCLUDE (night_store_mean, night_store_std, night_zscore, night_percentile),
       night_percentile AS time_anomaly
FROM peer_statistics PIVOT (
    max(store_mean) AS store_mean, max(store_std) AS store_std,
    max(zscore) AS zscore, max(percentile) AS percentile
    FOR metric IN ('refund_rate', 'void_rate', 'override_rate', 'avg_discount_pct', 'cash_rate',
                   'no_receipt_refund_rate', 'late_night_txn_pct' AS night)
    GROUP BY employee_id, year_month, store_id
)
