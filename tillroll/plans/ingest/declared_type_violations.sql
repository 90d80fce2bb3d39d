-- uses: line_feed as feed, sales
SELECT line_id, invoice_no, stock_code,
       CASE WHEN round(unit_price, 2) < 100000000 THEN round(unit_price, 2)::DECIMAL(10, 2) END AS unit_price,
       CASE WHEN total_amount < 100000000 THEN total_amount::DECIMAL(10, 2) END AS total_amount,
       customer_id, country,
       CASE WHEN length(invoice_no) > 20 THEN 'invoice_no'
            WHEN length(stock_code) > 20 THEN 'stock_code'
            WHEN round(sales.unit_price, 2) >= 100000000 THEN 'unit_price'
            WHEN sales.total_amount >= 100000000 THEN 'total_amount'
            WHEN length(customer_id) > 20 THEN 'customer_id'
            WHEN length(country) > 60 THEN 'country' END AS violation
FROM sales
