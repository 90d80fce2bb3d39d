-- uses: line_feed as feed, sales
SELECT sale_year, sale_month, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS invoice_count,
       count(DISTINCT customer_id) AS unique_customers, avg(total_amount) AS avg_basket_value
FROM sales
GROUP BY sale_year, sale_month
