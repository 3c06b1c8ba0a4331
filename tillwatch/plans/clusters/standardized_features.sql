-- uses: peer_statistics
WITH filled AS (SELECT employee_id, year_month, metric, coalesce(x, 0) AS x FROM peer_statistics),
scaled AS (
    SELECT *, if(min(x) OVER whole = max(x) OVER whole, 0,
                 (x - avg(x) OVER whole) / stddev_pop(x) OVER whole) AS standard
    FROM filled
    WINDOW whole AS (PARTITION BY metric)
)
SELECT *
FROM scaled PIVOT (
    max(standard) AS scaled
    FOR metric IN ('refund_rate', 'void_rate', 'override_rate', 'avg_discount_pct', 'cash_rate')
    GROUP BY employee_id, year_month
)
