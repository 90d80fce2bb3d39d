-- uses: line_feed as feed, sales
SELECT customer_id, country, sum(total_amount)::DOUBLE AS total_spent, count(*) AS total_orders,
       avg(total_amount) AS avg_order_value, sum(quantity)::BIGINT AS total_units_bought,
       max(invoice_date) AS last_purchase_date
FROM sales
WHERE customer_id <> 'Unknown'
GROUP BY customer_id, country
