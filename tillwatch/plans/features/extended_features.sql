-- The archive, with the months built from the sale lines in place of or beside its own rows.
-- uses: employee_feature_build, archive
SELECT employee_id, year_month, refund_rate, void_rate, override_rate, avg_discount_pct, cash_rate,
       no_receipt_refund_rate, high_discount_cash_count, refund_no_receipt_count
FROM (FROM employee_feature_build
      UNION ALL BY NAME
      FROM archive ANTI JOIN employee_feature_build USING (employee_id, year_month))
