-- uses: archive
WITH shown AS (
    SELECT *, 'high_discount_cash' AS pattern, high_discount_cash_count AS n FROM archive
    UNION ALL
    SELECT *, 'refund_no_receipt', refund_no_receipt_count FROM archive
), numbered AS (
    SELECT *,
           month_number - row_number() OVER (PARTITION BY employee_id, pattern ORDER BY year_month)
               AS streak
    FROM shown
    WHERE n > 0 AND month_number IS NOT NULL
)
SELECT employee_id, pattern, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*)::INTEGER AS month_count, sum(n)::BIGINT AS match_count
FROM numbered
GROUP BY employee_id, pattern, streak
HAVING count(*) >= 3
