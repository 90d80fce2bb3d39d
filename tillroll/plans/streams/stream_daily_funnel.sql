-- uses: message_feed as feed, typed_lines
SELECT msg_time::DATE AS msg_date, count(*) AS received,
       count(*) FILTER (fate = 'undecodable') AS undecodable,
       count(*) FILTER (fate = 'duplicates') AS duplicates,
       count(*) FILTER (fate = 'bad_numbers') AS bad_numbers,
       count(*) FILTER (fate = 'missing_keys') AS missing_keys,
       count(*) FILTER (fate = 'returned') AS returned,
       count(*) FILTER (fate = 'kept') AS kept
FROM (
    SELECT msg_time,
           CASE WHEN object IS NULL THEN 'undecodable'
                WHEN msg_offset > min(msg_offset) OVER (PARTITION BY object IS NULL, invoice_no, stock_code)
                THEN 'duplicates'
                WHEN NOT coalesce(quantity > 0 AND unit_price > 0, false) THEN 'bad_numbers'
                WHEN invoice_no IS NULL OR stock_code IS NULL THEN 'missing_keys'
                WHEN invoice_no LIKE 'C%' THEN 'returned'
                ELSE 'kept' END AS fate
    FROM typed_lines
)
GROUP BY ALL
