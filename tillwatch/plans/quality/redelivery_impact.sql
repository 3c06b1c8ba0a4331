-- uses: sale_lines, current_sale_lines
WITH both_views AS (
    SELECT *, TRUE AS raw FROM sale_lines UNION ALL SELECT *, FALSE FROM current_sale_lines
)
SELECT employee_id, year_month,
       count(*) FILTER (raw) AS raw_lines,
       count(*) FILTER (NOT raw) AS current_lines,
       count(*) FILTER (raw AND refund_flag = 1) AS raw_refunds,
       count(*) FILTER (NOT raw AND refund_flag = 1) AS current_refunds,
       count(*) FILTER (raw AND void_flag = 1) AS raw_voids,
       count(*) FILTER (NOT raw AND void_flag = 1) AS current_voids
FROM both_views
WHERE employee_id IS NOT NULL
GROUP BY employee_id, year_month
HAVING raw_lines <> current_lines OR raw_refunds <> current_refunds OR raw_voids <> current_voids
