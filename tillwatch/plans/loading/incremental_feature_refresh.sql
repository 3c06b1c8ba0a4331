-- uses: monthly_measures, sale_lines
WITH batches AS (
    SELECT employee_id, year_month, strftime(max(received_at), '%Y-%m') AS last_batch
    FROM sale_lines
    GROUP BY ALL
)
SELECT employee_id, year_month,
       transaction_count, refund_count, void_count, override_count, total_final_price,
       (sum(transaction_count) OVER recent)::BIGINT AS rolling90_transaction_count,
       (sum(refund_count) OVER recent)::BIGINT AS rolling90_refund_count,
       (sum(void_count) OVER recent)::BIGINT AS rolling90_void_count,
       (sum(override_count) OVER recent)::BIGINT AS rolling90_override_count,
       sum(total_final_price) OVER recent AS rolling90_total_final_price,
       last_batch
FROM monthly_measures JOIN batches USING (employee_id, year_month)
WINDOW recent AS (PARTITION BY employee_id ORDER BY year_month ROWS 2 PRECEDING)
