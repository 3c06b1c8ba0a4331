-- uses: monthly_measures
SELECT employee_id, year_month,
       (count(*) OVER recent)::INTEGER AS window_months,
       min(year_month) OVER recent AS window_first_month,
       (sum(transaction_count) OVER recent)::BIGINT AS window_lines,
       sum(refund_count) OVER recent
           / sum(transaction_count) FILTER (refund_count IS NOT NULL) OVER recent
           AS rolling_refund_rate,
       sum(void_count) OVER recent
           / sum(transaction_count) FILTER (void_count IS NOT NULL) OVER recent
           AS rolling_void_rate,
       sum(override_count) OVER recent
           / sum(transaction_count) FILTER (override_count IS NOT NULL) OVER recent
           AS rolling_override_rate
FROM monthly_measures
WINDOW recent AS (PARTITION BY employee_id ORDER BY year_month ROWS 2 PRECEDING)
