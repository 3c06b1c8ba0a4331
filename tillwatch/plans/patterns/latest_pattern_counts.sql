SELECT employee_id,
       coalesce(last(a.high_discount_cash_count ORDER BY year_month)
                FILTER (a.high_discount_cash_count IS NOT NULL), 0) AS high_discount_cash_count,
       coalesce(last(a.refund_no_receipt_count ORDER BY year_month)
                FILTER (a.refund_no_receipt_count IS NOT NULL), 0) AS refund_no_receipt_count,
       max(year_month) FILTER (a.high_discount_cash_count IS NOT NULL) AS high_discount_cash_month,
       max(year_month) FILTER (a.refund_no_receipt_count IS NOT NULL) AS refund_no_receipt_month
FROM employee_archive a
GROUP BY employee_id
