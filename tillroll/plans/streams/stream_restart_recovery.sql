-- uses: message_feed as feed, sales
SELECT country, count(*) AS line_count, sum(total_amount)::DOUBLE AS revenue,
       line_count AS partial_line_count, revenue AS partial_revenue
FROM sales
GROUP BY country
