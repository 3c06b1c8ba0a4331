-- uses: baseline_scores
WITH records AS (
    SELECT store_id, employee_id, count(*) FILTER (score >= 70) AS flagged_months,
           max(score) AS peak_score, last(year_month ORDER BY score, year_month) AS peak_month
    FROM baseline_scores
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
SELECT records.store_id,
       (row_number() OVER (
           PARTITION BY records.store_id ORDER BY flagged_months DESC, peak_score DESC, employee_id
       ))::INTEGER AS watch_rank,
       employee_id, employee_name, flagged_months, peak_score, peak_month
FROM records LEFT JOIN employee_master USING (employee_id)
QUALIFY watch_rank <= 5
