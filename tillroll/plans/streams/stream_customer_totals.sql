-- uses: message_feed as feed, sales
SELECT customer_id, sum(total_amount)::DOUBLE AS total_spent, count(*) AS line_count,
       count(DISTINCT invoice_no) AS order_count,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       last(country ORDER BY msg_offset) AS latest_country
FROM sales
WHERE customer_id <> 'Unknown'
GROUP BY customer_id
