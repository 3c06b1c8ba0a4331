-- uses: sale_lines
WITH steps AS (
    SELECT employee_id, year_month, store_id, transaction_timestamp AS rung_at,
           pos_terminal_id != lag(pos_terminal_id) OVER in_order
               AND rung_at <= lag(transaction_timestamp) OVER in_order + INTERVAL 5 MINUTE AS moved,
           store_id != lag(store_id) OVER in_order AS other_store
    FROM sale_lines
    WHERE employee_id IS NOT NULL AND pos_terminal_id IS NOT NULL
      AND transaction_timestamp IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY employee_id
        ORDER BY transaction_timestamp, pos_terminal_id, store_id NULLS FIRST
    )
), slots AS (
    SELECT employee_id, year_month, min(rung_at) AS first_at, bool_or(moved) AS shared,
           bool_or(moved AND other_store) AS moved_store, count(DISTINCT store_id) AS stores
    FROM steps
    GROUP BY employee_id, year_month, time_bucket(INTERVAL 5 MINUTE, rung_at)
)
SELECT employee_id, year_month,
       count(*) AS active_slots,
       count(*) FILTER (shared) AS shared_slots,
       count(*) FILTER (moved_store OR shared AND stores > 1) AS cross_store_slots,
       min(first_at) FILTER (shared) AS first_shared_at
FROM slots
GROUP BY ALL
HAVING shared_slots > 0
