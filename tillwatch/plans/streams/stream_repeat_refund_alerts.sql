-- uses: sale_lines
WITH refunds AS (
    SELECT employee_id, year_month, transaction_id, min(transaction_timestamp) AS rung_at
    FROM sale_lines
    WHERE refund_no_receipt AND employee_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, year_month, count(*) AS refund_count,
       list(transaction_id ORDER BY rung_at, transaction_id)[3] AS trigger_transaction_id,
       list(rung_at ORDER BY rung_at)[3] AS triggered_at
FROM refunds
GROUP BY ALL
HAVING count(*) >= 3
