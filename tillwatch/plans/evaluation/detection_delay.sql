-- uses: calibrated_risk_flags, archive
WITH periods AS (
    SELECT employee_id, year(first_month) * 12 + month(first_month) AS opens,
           coalesce(year(last_month) * 12 + month(last_month), 1000000000) AS closes
    FROM fraud_periods
    WHERE opens <= closes
), covered AS (
    SELECT employee_id, month_number, default_flag, risk_flag
    FROM calibrated_risk_flags JOIN archive USING (employee_id, year_month)
    JOIN periods USING (employee_id)
    WHERE month_number BETWEEN opens AND closes
), offenders AS (
    SELECT DISTINCT employee_id, fraud_type, unnest(['default', 'tuned']) AS flag_rule
    FROM anomaly_employees
    WHERE ground_truth = 1 AND employee_id IS NOT NULL AND fraud_type IS NOT NULL
), delays AS (
    SELECT fraud_type, flag_rule, employee_id IN (SELECT employee_id FROM covered) AS was_observed,
           (SELECT min(month_number) FROM covered
            WHERE employee_id = offender.employee_id
              AND if(flag_rule = 'default', default_flag, risk_flag) = 'High')
           - (SELECT min(opens) FROM periods WHERE employee_id = offender.employee_id) AS delay
    FROM offenders offender
)
SELECT fraud_type, flag_rule, count(*) AS offenders, count(*) FILTER (was_observed) AS observed,
       count(delay) AS detected, avg(delay) AS mean_delay, median(delay) AS median_delay,
       max(delay)::INTEGER AS max_delay
FROM delays
GROUP BY ALL
