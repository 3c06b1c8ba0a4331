-- uses: labelled_scores
WITH signals AS (
    SELECT positive, unnest(['score', 'refund', 'void', 'override', 'time']) AS signal,
           unnest([coalesce(round(x, 6), 0) FOR x IN [score, r, v, o, t]]) AS x
    FROM labelled_scores
), placed AS (
    SELECT signal, positive,
           sum(if(positive, 0, 1)) OVER (PARTITION BY signal) AS negatives,
           sum(if(positive, 0, 1)) OVER (PARTITION BY signal ORDER BY x)
               - sum(if(positive, 0, 1)) OVER (PARTITION BY signal, x) / 2 AS outranked,
           avg(positive::INTEGER) OVER (PARTITION BY signal ORDER BY x DESC) AS share_above
    FROM signals
)
SELECT signal, avg(outranked / negatives) AS roc_auc, avg(share_above) AS average_precision
FROM unnest(['score', 'refund', 'void', 'override', 'time']) AS listed (signal)
LEFT JOIN (FROM placed WHERE positive AND negatives > 0) USING (signal)
GROUP BY signal
