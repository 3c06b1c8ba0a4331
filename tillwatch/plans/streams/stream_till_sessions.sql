WITH marked AS (
    SELECT *, transaction_timestamp > lag(transaction_timestamp) OVER (
               PARTITION BY employee_id, pos_terminal_id ORDER BY transaction_timestamp
           ) + INTERVAL 30 MINUTE AS after_pause
    FROM pos_transactions
    WHERE employee_id IS NOT NULL AND pos_terminal_id IS NOT NULL
      AND transaction_timestamp IS NOT NULL
), numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (
               PARTITION BY employee_id, pos_terminal_id ORDER BY transaction_timestamp
           ) AS pauses
    FROM marked
)
SELECT employee_id, pos_terminal_id,
       min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
       count(*) AS line_count,
       count(*) FILTER (refund_flag = 1) AS refund_count,
       count(*) FILTER (void_flag = 1) AS void_count,
       count(*) FILTER (override_flag = 1) AS override_count,
       count(*) FILTER (hour(transaction_timestamp) >= 20) AS late_night_count
FROM numbered
GROUP BY employee_id, pos_terminal_id, pauses
