-- uses: labelled_scores
WITH counted AS (
    SELECT DISTINCT dense_rank() OVER downward AS score_rank, score AS threshold,
           (sum(if(positive, 1, 0)) OVER downward)::BIGINT AS tp,
           (sum(if(positive, 0, 1)) OVER downward)::BIGINT AS fp,
           (sum(if(positive, 1, 0)) OVER ())::BIGINT - tp AS fn,
           (sum(if(positive, 0, 1)) OVER ())::BIGINT - fp AS tn
    FROM labelled_scores
    WINDOW downward AS (ORDER BY score DESC)
)
SELECT *,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       fp / greatest(fp + tn, 1) AS fpr
FROM counted
