-- One row per delivery and pattern that it shows.
-- uses: sale_lines
SELECT *, 'high_discount_cash' AS pattern FROM sale_lines WHERE high_discount_cash
UNION ALL
SELECT *, 'refund_no_receipt' FROM sale_lines WHERE refund_no_receipt
