-- uses: stored_once
SELECT customer_id, sum(total_amount)::DOUBLE AS total_spent, count(*) AS line_count,
       count(DISTINCT invoice_no) AS order_count, total_spent / order_count AS avg_order_value,
       sum(quantity)::BIGINT AS total_units_bought, max(invoice_date) AS last_purchase_date,
       row_number() OVER (ORDER BY sum(total_amount) DESC, customer_id)::INTEGER AS sort_no
FROM stored_once
WHERE customer_id <> 'Unknown'
GROUP BY customer_id
QUALIFY sort_no <= 500
