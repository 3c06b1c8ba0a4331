-- The latest delivery of each sale line.
-- uses: sale_lines
SELECT *
FROM sale_lines
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
