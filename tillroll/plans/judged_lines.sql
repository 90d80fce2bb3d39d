-- uses: typed_lines
SELECT * REPLACE (
           upper(trim(regexp_replace(description, '[^\w\s\v]', '', 'g'), ' ')) AS description,
           coalesce(nullif(trim(customer_id, ' '), ''), 'Unknown') AS customer_id,
           trim(country, ' ') AS country
       ),
       arrival = min(arrival) OVER (PARTITION BY invoice_no, stock_code) AS is_first,
       coalesce(
           stock_code IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0, false
       ) AS is_valid,
       round(quantity * unit_price::DECIMAL(38, 4), 2) AS total_amount,
       hour(invoice_date)::INTEGER AS hour_of_day,
       (dayofweek(invoice_date) + 1)::INTEGER AS day_of_week,
       month(invoice_date)::INTEGER AS sale_month,
       year(invoice_date)::INTEGER AS sale_year
FROM typed_lines
