-- uses: labelled_scores
WITH folded AS (SELECT *, ((employee_id % 5 + 5) % 5)::INTEGER AS fold FROM labelled_scores),
training AS (
    SELECT score, positive, unnest([f FOR f IN range(5) IF f <> fold]) AS held_out FROM folded
), passing AS (
    SELECT held_out AS fold, score
    FROM training
    WINDOW whole AS (PARTITION BY held_out), downward AS (PARTITION BY held_out ORDER BY score DESC)
    QUALIFY sum(if(positive, 1, 0)) OVER whole > 0
        AND sum(if(positive, 1, 0)) OVER downward * 4
            >= sum(if(positive, 1, 0)) OVER whole * 3
        AND sum(if(positive, 0, 1)) OVER downward * 10
            <= sum(if(positive, 0, 1)) OVER whole
), judged AS (
    SELECT fold, threshold,
           count(*) FILTER (positive AND score >= threshold) AS tp,
           count(*) FILTER (NOT positive AND score >= threshold) AS fp,
           count(*) FILTER (positive AND score < threshold) AS fn,
           count(*) FILTER (NOT positive AND score < threshold) AS tn
    FROM folded JOIN (SELECT fold, min(score) AS threshold FROM passing GROUP BY fold) USING (fold)
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT fold FROM folded) LEFT JOIN judged USING (fold)
