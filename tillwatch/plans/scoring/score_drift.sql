-- uses: baseline_scores
WITH months AS (
    SELECT year_month, count(*) AS row_count, avg(score) AS mean_score, unnest(range(10)) AS bin
    FROM baseline_scores
    GROUP BY year_month
), filled AS (
    SELECT year_month, floor(score / 10) AS bin, count(*) AS n FROM baseline_scores GROUP BY ALL
), shares AS (
    SELECT year_month, row_count, mean_score,
           (coalesce(n, 0) + 5e-1) / (row_count + 5) AS p,
           (sum(coalesce(n, 0)) OVER same_bin + 5e-1) / (sum(row_count) OVER same_bin + 5) AS q
    FROM months LEFT JOIN filled USING (year_month, bin)
    WINDOW same_bin AS (PARTITION BY bin)
)
SELECT year_month, row_count, mean_score, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
