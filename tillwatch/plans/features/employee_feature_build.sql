-- uses: monthly_measures
SELECT m.*,
       refund_count / transaction_count AS refund_rate,
       void_count / transaction_count AS void_rate,
       override_count / transaction_count AS override_rate,
       sum_discount_pct / transaction_count AS avg_discount_pct,
       cash_count / transaction_count AS cash_rate,
       coalesce(refund_no_receipt_count / if(refund_count < 1, 1, refund_count), 0)
           AS no_receipt_refund_rate,
       high_discount_cash_count / transaction_count AS high_discount_cash_rate,
       total_final_price / transaction_count AS avg_transaction_value,
       late_night_count / transaction_count AS late_night_txn_pct,
       transaction_count AS transaction_frequency,
       high_risk_refund_count / if(refund_count < 1, 1, refund_count) AS high_risk_sku_refund_ratio,
       (sum(refund_count) OVER recent)::BIGINT AS rolling90_refund_count,
       (sum(void_count) OVER recent)::BIGINT AS rolling90_void_count,
       (sum(override_count) OVER recent)::BIGINT AS rolling90_override_count,
       (sum(transaction_count) OVER recent)::BIGINT AS rolling90_transaction_count,
       (sum(cash_count) OVER recent)::BIGINT AS rolling90_cash_count,
       (sum(refund_no_receipt_count) OVER recent)::BIGINT AS rolling90_refund_no_receipt_count,
       (sum(high_discount_cash_count) OVER recent)::BIGINT AS rolling90_high_discount_cash_count,
       sum(sum_discount_pct) OVER recent AS rolling90_sum_discount_pct,
       sum(total_final_price) OVER recent AS rolling90_total_final_price,
       sum(total_discount) OVER recent AS rolling90_total_discount,
       (sum(late_night_count) OVER recent)::BIGINT AS rolling90_late_night_count,
       (sum(high_risk_refund_count) OVER recent)::BIGINT AS rolling90_high_risk_refund_count,
       store_id, employee_name, job_role, hire_date, e.remarks AS remarks_x,
       store_name, store_region, store_format, s.remarks AS remarks_y
FROM monthly_measures m
JOIN employee_master e USING (employee_id)
JOIN store_master s USING (store_id)
WINDOW recent AS (PARTITION BY employee_id ORDER BY year_month ROWS 2 PRECEDING)
