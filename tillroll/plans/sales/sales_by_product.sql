-- uses: line_feed as feed, sales
SELECT stock_code, description, sum(quantity)::BIGINT AS total_qty_sold,
       sum(total_amount)::DOUBLE AS total_revenue, avg(unit_price) AS avg_unit_price,
       count(DISTINCT customer_id) AS unique_buyers, count(DISTINCT country) AS countries_reached
FROM sales
GROUP BY stock_code, description
