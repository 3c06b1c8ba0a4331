-- uses: sale_lines
WITH dated AS (
    SELECT *, transaction_timestamp::DATE AS business_date,
           received_at >= business_date + INTERVAL 30 HOUR AS late
    FROM sale_lines
    WHERE store_id IS NOT NULL AND transaction_timestamp IS NOT NULL
)
SELECT store_id, business_date,
       count(*) FILTER (NOT late) AS on_time_lines,
       count(*) FILTER (late) AS late_lines,
       count(*) FILTER (NOT late AND refund_flag = 1) AS refund_count,
       count(*) FILTER (NOT late AND void_flag = 1) AS void_count,
       coalesce(sum(final_price) FILTER (NOT late), 0) AS on_time_amount,
       coalesce(sum(final_price) FILTER (late), 0) AS late_amount
FROM dated
GROUP BY ALL
