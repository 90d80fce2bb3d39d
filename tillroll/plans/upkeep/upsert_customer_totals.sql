-- uses: new_sales
SELECT customer_id, country, sum(spent) AS total_spent, sum(lines)::BIGINT AS total_orders,
       sum(units)::BIGINT AS total_units_bought, sum(spent) / nullif(sum(lines), 0) AS avg_order_value,
       max(latest) AS last_purchase_date, sum(is_new)::BIGINT AS new_lines
FROM (
    SELECT customer_id, country, total_spent, total_orders, total_units_bought, last_purchase_date, 0
    FROM customer_partials
    UNION ALL
    SELECT customer_id, country, total_amount::DOUBLE, 1, quantity, invoice_date, 1 FROM new_sales
) entries (customer_id, country, spent, lines, units, latest, is_new)
WHERE customer_id <> 'Unknown'
GROUP BY customer_id, country
