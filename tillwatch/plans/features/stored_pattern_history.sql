-- uses: extended_features
SELECT employee_id, year_month, high_discount_cash_count, refund_no_receipt_count,
       (sum(high_discount_cash_count) OVER recent)::BIGINT AS rolling90_high_discount_cash_count,
       (sum(refund_no_receipt_count) OVER recent)::BIGINT AS rolling90_refund_no_receipt_count,
       coalesce(last_value(high_discount_cash_count IGNORE NULLS) OVER career, 0)
           AS latest_high_discount_cash_count,
       coalesce(last_value(refund_no_receipt_count IGNORE NULLS) OVER career, 0)
           AS latest_refund_no_receipt_count
FROM extended_features
WINDOW recent AS (PARTITION BY employee_id ORDER BY year_month ROWS 2 PRECEDING),
       career AS (PARTITION BY employee_id ORDER BY year_month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
