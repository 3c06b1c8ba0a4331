-- uses: current_sale_lines
WITH lines AS (
    SELECT *, (refund_flag = 0 AND void_flag = 0) AS is_sale
    FROM current_sale_lines LEFT JOIN sale_line_items USING (transaction_id)
)
SELECT transaction_id, employee_id, store_id, pos_terminal_id, transaction_timestamp, item_code,
       original_transaction_id, refund_amount, receipt_provided,
       CASE WHEN item_code IS NULL OR transaction_timestamp IS NULL
                 OR store_id IS NULL AND original_transaction_id IS NULL THEN 'incomplete'
            WHEN original_transaction_id IS NULL THEN 'no_sale'
            WHEN original_transaction_id NOT IN (SELECT transaction_id FROM lines)
                THEN 'unknown_original'
            ELSE 'wrong_original' END AS reason
FROM lines refund
WHERE refund_flag = 1
  AND NOT EXISTS (
      FROM lines sale
      WHERE sale.is_sale AND sale.item_code = refund.item_code
        AND sale.transaction_timestamp < refund.transaction_timestamp
        AND sale.transaction_id = refund.original_transaction_id)
  AND NOT (original_transaction_id IS NULL AND EXISTS (
      FROM lines sale
      WHERE sale.is_sale AND sale.item_code = refund.item_code
        AND sale.transaction_timestamp < refund.transaction_timestamp
        AND sale.store_id = refund.store_id))
