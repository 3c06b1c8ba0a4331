-- uses: sale_lines
SELECT employee_id, count(*) AS match_count
FROM sale_lines
WHERE payment_type = 'cash' AND net_share > 3e-1 AND employee_id IS NOT NULL
GROUP BY ALL
