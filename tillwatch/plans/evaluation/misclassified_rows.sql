-- uses: labelled_scores
SELECT employee_id, year_month, store_id, score AS risk_score,
       if(positive, 'false_negative', 'false_positive') AS error_kind
FROM labelled_scores
WHERE positive <> (score >= 85)
