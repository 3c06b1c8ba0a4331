-- uses: sale_lines
WITH days AS (
    SELECT DISTINCT employee_id, transaction_timestamp::DATE AS business_date FROM sale_lines
)
SELECT days.employee_id, business_date,
       count(*) AS transaction_count,
       count(*) FILTER (refund_flag = 1) / count(*) AS refund_rate,
       count(*) FILTER (void_flag = 1) / count(*) AS void_rate,
       count(*) FILTER (override_flag = 1) / count(*) AS override_rate,
       count(*) FILTER (refund_no_receipt) AS refund_no_receipt_count,
       count(DISTINCT transaction_timestamp::DATE)::INTEGER AS active_days
FROM days
JOIN sale_lines l
  ON l.employee_id = days.employee_id
 AND l.transaction_timestamp::DATE BETWEEN business_date - 29 AND business_date
GROUP BY ALL
