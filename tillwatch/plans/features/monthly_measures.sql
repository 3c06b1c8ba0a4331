-- The twelve measures of each known employee and month.
-- uses: sale_lines
SELECT employee_id, year_month,
       if(count(refund_flag) = count(*), sum(refund_flag), NULL)::BIGINT AS refund_count,
       if(count(void_flag) = count(*), sum(void_flag), NULL)::BIGINT AS void_count,
       if(count(override_flag) = count(*), sum(override_flag), NULL)::BIGINT AS override_count,
       count(*) AS transaction_count,
       count(*) FILTER (payment_type = 'Cash') AS cash_count,
       count(*) FILTER (refund_no_receipt) AS refund_no_receipt_count,
       count(*) FILTER (high_discount_cash) AS high_discount_cash_count,
       if(count(gross_share) = count(*), sum(gross_share), NULL) AS sum_discount_pct,
       if(count(final_price) = count(*), sum(final_price), NULL) AS total_final_price,
       if(count(discount_amount) = count(*), sum(discount_amount), NULL) AS total_discount,
       count(*) FILTER (hour(transaction_timestamp) >= 20) AS late_night_count,
       count(*) FILTER (item_price > 100 AND refund_flag IS DISTINCT FROM 0)
           AS high_risk_refund_count
FROM sale_lines
WHERE employee_id IS NOT NULL
GROUP BY ALL
