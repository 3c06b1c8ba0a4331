-- uses: current_sale_lines
WITH totals AS (
    SELECT item_code, count(*) AS line_count,
           count(*) FILTER (item_price > 100) AS high_value_count,
           count(*) FILTER (refund_flag = 1) AS refund_count,
           count(*) FILTER (refund_no_receipt) AS no_receipt_count,
           count(DISTINCT employee_id) FILTER (refund_flag = 1) AS refunding_employees,
           round(coalesce(sum(refund_amount) FILTER (refund_flag = 1), 0), 2) AS refunded_amount
    FROM current_sale_lines LEFT JOIN sale_line_items USING (transaction_id)
    GROUP BY item_code
)
SELECT *, row_number() OVER ranking AS loss_rank,
       sum(refunded_amount) OVER ranking / nullif(round(sum(refunded_amount) OVER (), 2), 0)
           AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY refunded_amount DESC, item_code NULLS LAST)
