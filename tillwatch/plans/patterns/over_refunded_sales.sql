-- uses: current_sale_lines
WITH refunds AS (
    SELECT original_transaction_id AS transaction_id, employee_id AS refunder,
           refund_amount AS amount,
           count(*) OVER (PARTITION BY original_transaction_id, employee_id) AS own_refunds
    FROM current_sale_lines JOIN sale_line_items USING (transaction_id)
    WHERE refund_flag = 1
)
SELECT transaction_id, store_id, final_price,
       count(*) AS refund_count,
       count(DISTINCT refunder) AS refunding_employees,
       first(refunder ORDER BY own_refunds DESC, refunder) FILTER (refunder IS NOT NULL)
           AS top_employee_id,
       coalesce(sum(amount), 0) AS refunded_amount,
       refunded_amount - final_price AS excess_amount
FROM current_sale_lines JOIN refunds USING (transaction_id)
WHERE refund_flag = 0 AND void_flag = 0
GROUP BY transaction_id, store_id, final_price
HAVING excess_amount > 5e-3
