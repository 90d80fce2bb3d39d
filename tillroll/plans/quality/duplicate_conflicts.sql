SELECT invoice_no, stock_code, count(*) AS line_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT [description, quantity, invoice_date, unit_price, customer_id, country]) AS version_count,
       concat_ws(
           ',',
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [description]) > 1, 'description', NULL),
           if(count(DISTINCT [invoice_date]) > 1, 'invoice_date', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL)
       ) AS differing_fields,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000000 AS span_seconds
FROM invoice_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
GROUP BY invoice_no, stock_code
HAVING count(*) > 1
