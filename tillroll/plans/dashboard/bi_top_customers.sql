SELECT *, row_number() OVER (ORDER BY total_spent DESC, customer_id, country NULLS LAST)::INTEGER AS sort_no
FROM (
    SELECT customer_id, country, round(sum(total_spent::DECIMAL(38, 10)), 2)::DOUBLE AS total_spent,
           sum(total_orders)::BIGINT AS total_orders, avg(avg_order_value) AS avg_order_value,
           sum(total_units_bought)::BIGINT AS total_units_bought,
           max(last_purchase_date) AS last_purchase_date
    FROM customer_partials
    WHERE customer_id <> 'Unknown'
    GROUP BY customer_id, country
)
QUALIFY sort_no <= 500
