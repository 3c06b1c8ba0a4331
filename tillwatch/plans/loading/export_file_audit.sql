WITH files AS (
    SELECT file_name,
           coalesce(string_split(max(line_text) FILTER (line_no = 1 AND line_text <> ''), ','), [])
               AS header,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
           list((line_no, line_text) ORDER BY line_no) AS body,
           ['transaction_id', 'employee_id', 'store_id', 'pos_terminal_id', 'transaction_timestamp',
            'item_price', 'quantity', 'discount_amount', 'final_price', 'refund_amount',
            'payment_type', 'refund_flag', 'void_flag', 'override_flag', 'receipt_provided',
            'till_note'] AS expected
    FROM till_export_lines
    GROUP BY file_name
)
SELECT file_name,
       len(header)::INTEGER AS column_count,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN header]), ','), '')
           AS missing_columns,
       coalesce(
           array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN expected])), ','),
           ''
       ) AS extra_columns,
       data_lines,
       nullif(min(file_name) OVER (PARTITION BY body), file_name) AS duplicate_of
FROM files
