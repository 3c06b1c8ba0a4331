-- uses: current_sale_lines
WITH firsts AS (
    SELECT transaction_id, min(received_at) AS first_received_at FROM pos_transactions GROUP BY ALL
)
SELECT * EXCLUDE (year_month, gross_share, net_share, high_discount_cash, refund_no_receipt)
FROM current_sale_lines JOIN firsts USING (transaction_id)
