-- Each employee-month's score under each profile; null if a component is unknown.
-- uses: labelled_scores
SELECT * REPLACE (
    round(100 * (refund_weight * r + void_weight * v + override_weight * o
                 + cluster_weight * 5e-1 + time_weight * t), 6) AS score
)
FROM (
    SELECT *, unnest((SELECT list(p) FROM scoring_profiles p), recursive := TRUE)
    FROM labelled_scores
)
