-- uses: peer_statistics
WITH pooled AS (
    SELECT *, CASE WHEN store_id IS NOT NULL THEN
                  sum(x * transaction_count) OVER store
                  / nullif(sum(transaction_count) FILTER (x IS NOT NULL) OVER store, 0)
              END AS usual
    FROM peer_statistics
    JOIN (SELECT employee_id, year_month, transaction_count FROM employee_archive)
        USING (employee_id, year_month)
    WINDOW store AS (PARTITION BY store_id, metric)
)
SELECT *
FROM pooled PIVOT (
    max((x * transaction_count + usual * 50) / (transaction_count + 50)) AS adjusted,
    max(x * transaction_count - usual * transaction_count) AS excess
    FOR metric IN ('refund_rate', 'void_rate', 'override_rate')
    GROUP BY employee_id, year_month, store_id, transaction_count
)
