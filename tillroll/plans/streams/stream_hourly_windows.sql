-- uses: line_feed as feed, sales
SELECT date_trunc('hour', invoice_date) AS window_start, country, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(total_amount)::DOUBLE AS revenue
FROM sales
WHERE invoice_date BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
