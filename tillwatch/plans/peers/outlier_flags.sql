-- uses: outlier_tests
SELECT *
FROM outlier_tests PIVOT (
    max(z) AS outlier_z, max(iqr) AS outlier_iqr, max(pct) AS outlier_pct
    FOR metric IN ('refund_rate', 'void_rate', 'override_rate', 'avg_discount_pct', 'cash_rate',
                   'no_receipt_refund_rate')
    GROUP BY employee_id, year_month, store_id
)
