-- uses: extended_features
WITH metric_values AS (
    SELECT metric, x
    FROM unnest(['refund_rate', 'void_rate', 'override_rate', 'avg_discount_pct', 'cash_rate',
                 'no_receipt_refund_rate']) AS listed (metric)
    LEFT JOIN (FROM extended_features UNPIVOT (x FOR metric IN (
        refund_rate, void_rate, override_rate, avg_discount_pct, cash_rate, no_receipt_refund_rate
    ))) USING (metric)
), fenced AS (
    SELECT metric, value_count,
           v[floor(at1)::BIGINT + 1] + (v[ceil(at1)::BIGINT + 1] - v[floor(at1)::BIGINT + 1])
               * (at1 - floor(at1)) AS q1,
           v[floor(at3)::BIGINT + 1] + (v[ceil(at3)::BIGINT + 1] - v[floor(at3)::BIGINT + 1])
               * (at3 - floor(at3)) AS q3,
           q1 - 15e-1 * (q3 - q1) AS lower_fence,
           q3 + 15e-1 * (q3 - q1) AS upper_fence
    FROM (SELECT metric, count(x) AS value_count, list(x ORDER BY x) AS v,
                 (value_count - 1) / 4 AS at1, (value_count - 1) * 3 / 4 AS at3
          FROM metric_values
          GROUP BY metric)
)
SELECT fenced.*,
       count(*) FILTER (x < lower_fence) AS below_count,
       count(*) FILTER (x > upper_fence) AS above_count
FROM fenced JOIN metric_values USING (metric)
GROUP BY ALL
