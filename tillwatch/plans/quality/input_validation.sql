WITH checked AS (
    SELECT 'pos_transactions' AS table_name, transaction_id AS id, '' AS month,
           'employee' AS kind, employee_id AS target
    FROM pos_transactions
    UNION ALL
    SELECT 'employee_archive', employee_id, year_month, 'employee', employee_id
    FROM employee_archive
    UNION ALL
    SELECT 'anomaly_employees', employee_id, '', 'employee', employee_id FROM anomaly_employees
    UNION ALL
    SELECT 'features_pos_monthly', pos_terminal_id, year_month, 'store', store_id
    FROM features_pos_monthly
    UNION ALL
    SELECT 'employee_master', employee_id, '', 'store', store_id FROM employee_master
), masters AS (
    SELECT 'employee' AS kind, employee_id AS target, TRUE AS known FROM employee_master
    UNION ALL
    SELECT 'store', store_id, TRUE FROM store_master
), judged AS (
    SELECT *, id IS NULL OR month IS NULL AS null_key,
           count(*) OVER (PARTITION BY table_name, id, month) AS copies
    FROM checked LEFT JOIN masters USING (kind, target)
)
SELECT table_name,
       count(kind) AS row_count,
       count(kind) > 0 AS has_rows,
       count(*) FILTER (null_key) AS null_key_rows,
       count(DISTINCT (id, month)) FILTER (copies > 1 AND NOT null_key) AS repeated_keys,
       count(target) FILTER (known IS NULL) AS unknown_reference_rows
FROM unnest(['pos_transactions', 'employee_archive', 'anomaly_employees', 'features_pos_monthly',
             'employee_master']) AS listed (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
