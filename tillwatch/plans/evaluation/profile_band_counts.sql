-- uses: profile_scores
SELECT profile_name,
       CASE WHEN score IS NULL THEN 'Unscored' WHEN score < 0 OR score >= 100 THEN 'Unbanded'
            WHEN score >= high_edge THEN 'High' WHEN score >= moderate_edge THEN 'Moderate'
            ELSE 'Monitor' END AS band,
       count(*) AS row_count,
       count(DISTINCT employee_id) AS employee_count,
       count(*) FILTER (positive) AS positive_rows
FROM profile_scores
GROUP BY ALL
