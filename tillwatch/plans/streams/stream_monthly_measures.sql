-- uses: monthly_measures
SELECT * FROM monthly_measures
