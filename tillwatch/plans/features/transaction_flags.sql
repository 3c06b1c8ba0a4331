-- uses: sale_lines
SELECT transaction_id, received_at, employee_id, year_month,
       gross_share AS discount_pct,
       if(hour(transaction_timestamp) >= 20, 1, 0) AS is_late_night,
       if(item_price > 100, 1, 0) AS is_high_risk_item,
       if(payment_type = 'Cash', 1, 0) AS is_cash,
       high_discount_cash::INTEGER AS high_discount_cash,
       refund_no_receipt::INTEGER AS refund_no_receipt,
       if(item_price > 100 AND refund_flag IS DISTINCT FROM 0, 1, 0) AS high_risk_refund
FROM sale_lines
