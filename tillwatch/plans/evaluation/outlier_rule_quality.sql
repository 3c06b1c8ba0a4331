-- uses: outlier_tests, labelled_scores, metric_quartile_fences
WITH rules AS (
    SELECT metric, unnest(['z', 'iqr', 'pct']) AS outlier_rule FROM metric_quartile_fences
), outcomes AS (
    SELECT metric, positive,
           unnest(['z', 'iqr', 'pct']) AS outlier_rule, unnest([z, iqr, pct]) = 1 AS flagged
    FROM outlier_tests JOIN labelled_scores USING (employee_id, year_month)
)
SELECT metric, outlier_rule,
       count(*) FILTER (flagged AND positive) AS tp,
       count(*) FILTER (flagged AND NOT positive) AS fp,
       count(*) FILTER (NOT flagged AND positive) AS fn,
       count(*) FILTER (NOT flagged AND NOT positive) AS tn,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       fp / greatest(fp + tn, 1) AS fpr
FROM rules LEFT JOIN outcomes USING (metric, outlier_rule)
GROUP BY metric, outlier_rule
