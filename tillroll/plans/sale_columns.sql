-- uses: sales
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
       customer_id, country, total_amount::DOUBLE AS total_amount,
       hour_of_day, day_of_week, sale_month, sale_year
FROM sales
