-- uses: latest_pattern_counts
WITH totals AS (
    SELECT store_id,
           sum(high_discount_cash_count)::BIGINT AS high_discount_cash_count,
           sum(refund_no_receipt_count)::BIGINT AS refund_no_receipt_count
    FROM latest_pattern_counts LEFT JOIN employee_master USING (employee_id)
    GROUP BY store_id
)
SELECT *,
       if(high_discount_cash_count >= refund_no_receipt_count,
          'high_discount_cash_count', 'refund_no_receipt_count') AS top_pattern,
       high_discount_cash_count + refund_no_receipt_count AS total_patterns
FROM totals
