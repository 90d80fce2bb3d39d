SELECT stock_code,
       first(description ORDER BY name_lines DESC, description) FILTER (description <> '') AS description,
       count(DISTINCT t.description) FILTER (t.description <> '') AS description_count,
       first(unit_price ORDER BY price_lines DESC, unit_price) FILTER (unit_price > 0) AS usual_price,
       min(invoice_date) AS first_sold, max(invoice_date) AS last_sold, count(*) AS line_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS name_lines,
           count(*) OVER (PARTITION BY stock_code, unit_price) AS price_lines
    FROM stored_transactions
) t
GROUP BY stock_code
