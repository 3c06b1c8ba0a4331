-- uses: profile_scores
WITH curve AS (
    SELECT profile_name, threshold,
           avg(positive::INTEGER) OVER downward AS precision,
           sum(if(positive, 1, 0)) OVER downward
               / greatest(sum(if(positive, 1, 0)) OVER whole, 1) AS recall,
           sum(if(positive, 0, 1)) OVER downward
               / greatest(sum(if(positive, 0, 1)) OVER whole, 1) AS fpr
    FROM (SELECT *, coalesce(score, 0) AS threshold FROM profile_scores)
    WINDOW whole AS (PARTITION BY profile_name),
           downward AS (PARTITION BY profile_name ORDER BY threshold DESC)
    QUALIFY recall >= target_recall AND fpr <= target_fpr
), lowest AS (
    SELECT * FROM curve QUALIFY row_number() OVER (PARTITION BY profile_name ORDER BY threshold) = 1
)
SELECT profile_name, threshold IS NOT NULL AS found, threshold, precision, recall, fpr
FROM scoring_profiles LEFT JOIN lowest USING (profile_name)
