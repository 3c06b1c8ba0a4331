-- uses: baseline_scores, archive
WITH dated AS (
    SELECT employee_id, month_number, band
    FROM baseline_scores JOIN archive USING (employee_id, year_month)
)
SELECT a.band AS from_band, b.band AS to_band, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.band) AS share
FROM dated a JOIN dated b ON b.employee_id = a.employee_id AND b.month_number = a.month_number + 1
GROUP BY a.band, b.band
