-- uses: sale_lines
SELECT CASE grouping(store_region, store_id)
            WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'chain' END AS rollup_level,
       year_month, store_region, store_id,
       count(*) AS line_count,
       coalesce(sum(final_price), 0) AS total_final_price,
       coalesce(sum(discount_amount), 0) AS total_discount,
       coalesce(sum(refund_amount) FILTER (refund_flag = 1), 0) AS refunded_amount,
       coalesce(sum(refund_amount) FILTER (refund_no_receipt), 0) AS no_receipt_amount,
       coalesce(sum(final_price) FILTER (void_flag = 1), 0) AS voided_amount
FROM sale_lines LEFT JOIN store_master USING (store_id)
GROUP BY year_month, ROLLUP (store_region, store_id)
