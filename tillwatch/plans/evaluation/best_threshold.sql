-- uses: threshold_curve
SELECT TRUE AS found, * EXCLUDE (score_rank)
FROM threshold_curve
WHERE recall >= 75e-2 AND fpr <= 1e-1
UNION ALL BY NAME
SELECT FALSE AS found
ORDER BY found DESC, threshold
LIMIT 1
