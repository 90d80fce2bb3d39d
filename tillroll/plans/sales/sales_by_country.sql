-- uses: line_feed as feed, sales
SELECT country, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS invoice_count,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_units_sold
FROM sales
GROUP BY country
