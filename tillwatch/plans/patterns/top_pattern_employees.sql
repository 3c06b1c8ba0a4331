-- uses: pattern_matches
SELECT store_id, pattern,
       (row_number() OVER (store ORDER BY count(*) DESC, employee_id))::INTEGER AS employee_rank,
       employee_id,
       count(*) AS match_count,
       count(*) / sum(count(*)) OVER store AS store_share
FROM pattern_matches
WHERE store_id IS NOT NULL AND employee_id IS NOT NULL
GROUP BY store_id, pattern, employee_id
WINDOW store AS (PARTITION BY store_id, pattern)
QUALIFY employee_rank <= 5
