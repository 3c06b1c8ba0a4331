WITH feed AS (
    SELECT pos_terminal_id, store_id, year_month,
           if(isnan(refund_rate), NULL, refund_rate) AS refund_rate,
           if(isnan(void_rate), NULL, void_rate) AS void_rate,
           if(isnan(override_rate), NULL, override_rate) AS override_rate,
           if(isnan(high_risk_employee_ratio), NULL, high_risk_employee_ratio)
               AS high_risk_employee_ratio
    FROM features_pos_monthly
)
SELECT pos_terminal_id, store_id, year_month,
       (refund_rate * 20 + void_rate * 20 + override_rate * 20 + high_risk_employee_ratio * 40)
           * 100 AS risk_score,
       refund_rate, void_rate, high_risk_employee_ratio,
       CASE WHEN risk_score < 0 THEN NULL WHEN risk_score < 70 THEN 'Monitor'
            WHEN risk_score < 85 THEN 'Moderate' WHEN risk_score < 100 THEN 'High' END AS risk_flag
FROM feed
