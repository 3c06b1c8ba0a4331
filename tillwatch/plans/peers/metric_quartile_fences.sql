-- uses: peer_statistics
WITH sorted AS (
    SELECT metric, count(x) AS n, list(x ORDER BY x) FILTER (x IS NOT NULL) AS v,
           (n - 1) / 4 AS at1, (n - 1) * 3 / 4 AS at3,
           v[floor(at1)::BIGINT + 1] AS low1, v[ceil(at1)::BIGINT + 1] AS high1,
           v[floor(at3)::BIGINT + 1] AS low3, v[ceil(at3)::BIGINT + 1] AS high3
    FROM unnest(['refund_rate', 'void_rate', 'override_rate', 'avg_discount_pct', 'cash_rate',
                 'no_receipt_refund_rate']) AS listed (metric)
    LEFT JOIN peer_statistics USING (metric)
    GROUP BY metric
), fenced AS (
    SELECT metric, n AS value_count,
           low1 + (high1 - low1) * (at1 - floor(at1)) AS q1,
           low3 + (high3 - low3) * (at3 - floor(at3)) AS q3,
           q1 - 15e-1 * (q3 - q1) AS lower_fence,
           q3 + 15e-1 * (q3 - q1) AS upper_fence
    FROM sorted
)
SELECT fenced.*,
       count(*) FILTER (x < lower_fence) AS below_count,
       count(*) FILTER (x > upper_fence) AS above_count
FROM fenced LEFT JOIN peer_statistics USING (metric)
GROUP BY ALL
