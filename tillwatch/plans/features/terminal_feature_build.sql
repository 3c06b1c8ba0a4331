-- uses: sale_lines
WITH busiest AS (
    SELECT pos_terminal_id, year_month, store_id
    FROM sale_lines
    WHERE store_id IS NOT NULL
    GROUP BY pos_terminal_id, year_month, store_id
    QUALIFY row_number() OVER (
        PARTITION BY pos_terminal_id, year_month ORDER BY count(*) DESC, store_id
    ) = 1
)
SELECT pos_terminal_id, year_month, busiest.store_id,
       count(*) AS transaction_count,
       count(DISTINCT employee_id) AS employee_count,
       if(count(refund_flag) = count(*), sum(refund_flag) / count(*), NULL) AS refund_rate,
       if(count(void_flag) = count(*), sum(void_flag) / count(*), NULL) AS void_rate,
       if(count(override_flag) = count(*), sum(override_flag) / count(*), NULL) AS override_rate
FROM sale_lines LEFT JOIN busiest USING (pos_terminal_id, year_month)
WHERE pos_terminal_id IS NOT NULL
GROUP BY ALL
