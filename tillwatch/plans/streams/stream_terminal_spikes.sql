WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_timestamp)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM pos_transactions
    WHERE pos_terminal_id IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT pos_terminal_id, window_start, count(*) AS line_count,
       count(*) FILTER (refund_flag = 1 OR void_flag = 1 OR override_flag = 1) AS exception_count
FROM placed
GROUP BY ALL
HAVING exception_count >= 3
