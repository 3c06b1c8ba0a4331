-- uses: employee_feature_build, archive
SELECT employee_id, year_month, f.store_id, f.transaction_count, f.refund_rate, f.void_rate,
       f.override_rate, f.cash_rate, f.late_night_txn_pct,
       if(archive.employee_id IS NULL, 'inserted', 'updated') AS merge_action
FROM employee_feature_build f LEFT JOIN archive USING (employee_id, year_month)
UNION ALL
SELECT employee_id, year_month, store_id, transaction_count, refund_rate, void_rate,
       override_rate, cash_rate, late_night_txn_pct, 'kept'
FROM archive ANTI JOIN employee_feature_build USING (employee_id, year_month)
