-- uses: sale_lines
SELECT CASE WHEN l.employee_id IS NULL THEN 'null_employee'
            WHEN e.employee_id IS NULL THEN 'unknown_employee'
            WHEN e.store_id IS NULL THEN 'null_store'
            ELSE 'unknown_store' END AS reason,
       l.employee_id,
       count(*) AS line_count,
       coalesce(sum(final_price), 0) AS total_final_price,
       min(transaction_timestamp) AS first_seen,
       max(transaction_timestamp) AS last_seen
FROM sale_lines l
LEFT JOIN employee_master e ON e.employee_id = l.employee_id
LEFT JOIN store_master s ON s.store_id = e.store_id
WHERE s.store_id IS NULL
GROUP BY ALL
