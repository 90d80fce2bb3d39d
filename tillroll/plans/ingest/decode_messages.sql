-- uses: message_feed as feed, typed_lines
SELECT msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            ELSE 'ok' END AS status,
       invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
       customer_id, country, coalesce(msg_key = encode(invoice_no), false) AS key_matches
FROM typed_lines
