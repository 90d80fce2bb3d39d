-- uses: line_feed as feed, sales
SELECT day_of_week, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS transaction_count,
       avg(total_amount) AS avg_order_value
FROM sales
GROUP BY day_of_week
