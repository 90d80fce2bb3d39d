-- uses: line_feed as feed, typed_lines
SELECT field_name,
       count(line_id) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (is_blank) AS blank_count,
       count(*) FILTER (NOT is_blank AND regexp_matches(value, '^[\s\v]|[\s\v]$')) AS padded_count,
       count(*) FILTER (
           NOT is_blank
           AND CASE field_name WHEN 'quantity' THEN quantity IS NULL
                               WHEN 'unit_price' THEN unit_price IS NULL
                               WHEN 'invoice_date' THEN invoice_date IS NULL END
       ) AS unreadable_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM (
    SELECT line_id, field_name, value, regexp_full_match(value, '[\s\v]*') AS is_blank
    FROM invoice_lines UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (
            invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
        )
    )
)
JOIN typed_lines USING (line_id)
RIGHT JOIN (
    SELECT unnest([
        'invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id', 'country'
    ]) AS field_name
) USING (field_name)
GROUP BY field_name
