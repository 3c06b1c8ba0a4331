-- Every delivery with NaN as null, and its month, discount shares and pattern tests.
WITH known AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(quantity), NULL, quantity) AS quantity,
        if(isnan(discount_amount), NULL, discount_amount) AS discount_amount,
        if(isnan(final_price), NULL, final_price) AS final_price,
        if(isnan(refund_amount), NULL, refund_amount) AS refund_amount
    )
    FROM pos_transactions
)
SELECT *,
       coalesce(strftime(transaction_timestamp, '%Y-%m'), 'NaT') AS year_month,
       discount_amount / if(item_price * quantity < 1, 1, item_price * quantity) AS gross_share,
       discount_amount / if(final_price < 1, 1, final_price) AS net_share,
       (payment_type = 'Cash' AND gross_share > 3e-1) IS TRUE AS high_discount_cash,
       (refund_flag = 1 AND receipt_provided = 0) IS TRUE AS refund_no_receipt
FROM known
