-- uses: labelled_scores, archive
WITH months AS (
    SELECT score, positive AND EXISTS (
               FROM fraud_periods p
               WHERE p.employee_id = s.employee_id
                 AND month_number >= year(first_month) * 12 + month(first_month)
                 AND (month_number > year(last_month) * 12 + month(last_month)) IS NOT TRUE
           ) AS covered
    FROM labelled_scores s JOIN archive USING (employee_id, year_month)
), curve AS (
    SELECT DISTINCT score AS threshold,
           (sum(if(covered, 1, 0)) OVER downward)::BIGINT AS tp,
           (sum(if(covered, 0, 1)) OVER downward)::BIGINT AS fp,
           (sum(if(covered, 1, 0)) OVER ())::BIGINT - tp AS fn,
           (sum(if(covered, 0, 1)) OVER ())::BIGINT - fp AS tn
    FROM months
    WINDOW downward AS (ORDER BY score DESC)
)
SELECT TRUE AS found, *, tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall, fp / greatest(fp + tn, 1) AS fpr
FROM curve
WHERE recall >= 75e-2 AND fpr <= 1e-1
UNION ALL BY NAME
SELECT FALSE AS found
ORDER BY found DESC, threshold
LIMIT 1
