-- uses: stored_once
SELECT country, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS invoice_count,
       avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_units_sold,
       row_number() OVER (ORDER BY sum(total_amount) DESC, country NULLS LAST)::INTEGER AS sort_no
FROM stored_once
GROUP BY country
