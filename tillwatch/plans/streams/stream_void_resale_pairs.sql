-- uses: sale_lines
SELECT DISTINCT v.transaction_id AS void_transaction_id, s.transaction_id AS sale_transaction_id,
       pos_terminal_id
FROM sale_lines v JOIN sale_lines s USING (pos_terminal_id, item_price)
WHERE v.void_flag = 1 AND s.void_flag = 0 AND s.refund_flag = 0
  AND s.transaction_id <> v.transaction_id
  AND s.transaction_timestamp
      BETWEEN v.transaction_timestamp AND v.transaction_timestamp + INTERVAL 10 MINUTE
