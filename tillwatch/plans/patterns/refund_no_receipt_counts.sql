SELECT employee_id, count(*) AS match_count
FROM pos_transactions
WHERE refund_flag = 1 AND receipt_provided = 0 AND employee_id IS NOT NULL
GROUP BY ALL
