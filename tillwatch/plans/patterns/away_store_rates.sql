WITH placed AS (
    SELECT l.*, e.store_id AS home_store_id, l.store_id = e.store_id AS at_home
    FROM pos_transactions l JOIN employee_master e USING (employee_id)
)
SELECT employee_id, home_store_id,
       count(*) FILTER (at_home) AS home_lines,
       avg(if(refund_flag = 1, 1, 0)) FILTER (at_home) AS home_refund_rate,
       avg(if(void_flag = 1, 1, 0)) FILTER (at_home) AS home_void_rate,
       avg(if(override_flag = 1, 1, 0)) FILTER (at_home) AS home_override_rate,
       count(*) FILTER (NOT at_home) AS away_lines,
       avg(if(refund_flag = 1, 1, 0)) FILTER (NOT at_home) AS away_refund_rate,
       avg(if(void_flag = 1, 1, 0)) FILTER (NOT at_home) AS away_void_rate,
       avg(if(override_flag = 1, 1, 0)) FILTER (NOT at_home) AS away_override_rate
FROM placed
GROUP BY ALL
HAVING away_lines > 0
