-- uses: current_sale_lines
WITH refunds AS (SELECT * FROM current_sale_lines WHERE refund_no_receipt)
SELECT r.transaction_id, r.employee_id, r.transaction_timestamp,
       count(*) AS refunds_in_hour,
       min(earlier.transaction_timestamp) AS first_refund_at,
       coalesce(sum(earlier.refund_amount), 0) AS amount_in_hour
FROM refunds r
JOIN refunds earlier
  ON earlier.employee_id = r.employee_id
 AND earlier.transaction_timestamp
     BETWEEN r.transaction_timestamp - INTERVAL 60 MINUTE AND r.transaction_timestamp
GROUP BY ALL
HAVING count(*) >= 3
