-- The stored employee features with NaN as null, and a number for each real month.
SELECT * REPLACE (
           if(isnan(refund_rate), NULL, refund_rate) AS refund_rate,
           if(isnan(void_rate), NULL, void_rate) AS void_rate,
           if(isnan(override_rate), NULL, override_rate) AS override_rate,
           if(isnan(avg_discount_pct), NULL, avg_discount_pct) AS avg_discount_pct,
           if(isnan(cash_rate), NULL, cash_rate) AS cash_rate,
           if(isnan(no_receipt_refund_rate), NULL, no_receipt_refund_rate)
               AS no_receipt_refund_rate,
           if(isnan(late_night_txn_pct), NULL, late_night_txn_pct) AS late_night_txn_pct
       ),
       CASE WHEN regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN left(year_month, 4)::INTEGER * 12 + right(year_month, 2)::INTEGER
       END AS month_number
FROM employee_archive
