-- uses: line_feed as feed, sales
SELECT invoice_no, first(customer_id ORDER BY line_id) AS customer_id,
       first(country ORDER BY line_id) AS country, min(invoice_date) AS invoice_date,
       count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DOUBLE AS invoice_amount,
       first(stock_code ORDER BY total_amount DESC, line_id) AS top_stock_code
FROM sales
GROUP BY invoice_no
