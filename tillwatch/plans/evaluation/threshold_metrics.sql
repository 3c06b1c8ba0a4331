-- uses: labelled_scores
SELECT threshold::INTEGER AS threshold, tp, fp, fn, tn,
       tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall,
       fp / greatest(fp + tn, 1) AS fpr
FROM (
    SELECT threshold,
           (SELECT count(*) FROM labelled_scores WHERE positive AND score >= threshold) AS tp,
           (SELECT count(*) FROM labelled_scores WHERE NOT positive AND score >= threshold) AS fp,
           (SELECT count(*) FROM labelled_scores WHERE positive AND score < threshold) AS fn,
           (SELECT count(*) FROM labelled_scores WHERE NOT positive AND score < threshold) AS tn
    FROM range(0, 101, 5) AS listed (threshold)
)
