-- uses: pattern_matches
SELECT DISTINCT transaction_id, employee_id, pattern, e.store_id AS home_store_id, employee_name
FROM pattern_matches LEFT JOIN employee_master e USING (employee_id)
WHERE employee_id IS NOT NULL
