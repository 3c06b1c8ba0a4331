-- uses: baseline_scores, current_sale_lines, pattern_matches
WITH peaks AS (SELECT employee_id, max(score) AS peak_score FROM baseline_scores GROUP BY ALL)
SELECT DISTINCT transaction_id, pattern, employee_id, peak_score,
       store_id, pos_terminal_id, transaction_timestamp, till_note
FROM pattern_matches
SEMI JOIN current_sale_lines USING (transaction_id, received_at)
JOIN peaks USING (employee_id)
WHERE peak_score >= 85
