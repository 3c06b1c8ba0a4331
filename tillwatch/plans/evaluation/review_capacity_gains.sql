-- uses: labelled_scores
WITH queue AS (
    SELECT positive,
           row_number() OVER (ORDER BY sum(round(score * 1e6)) / count(*) DESC, employee_id)
               AS place
    FROM labelled_scores
    GROUP BY employee_id, positive
), capacities AS (
    SELECT p::INTEGER AS review_percent, ((SELECT count(*) FROM queue) * p + 99) // 100 AS reviewed
    FROM range(1, 101) AS listed (p)
), gains AS (
    SELECT *, (SELECT count(*) FROM queue WHERE positive AND place <= reviewed) AS offenders_found
    FROM capacities
)
SELECT *,
       offenders_found / greatest(reviewed, 1) AS precision,
       offenders_found / greatest((SELECT count(*) FROM queue WHERE positive), 1) AS recall
FROM gains
