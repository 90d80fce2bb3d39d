SELECT country, sum(total_revenue)::DOUBLE AS total_revenue, sum(invoice_count)::BIGINT AS invoice_count,
       avg(avg_order_value) AS avg_order_value, sum(unique_customers)::BIGINT AS unique_customers,
       sum(total_units_sold)::BIGINT AS total_units_sold,
       row_number() OVER (ORDER BY sum(p.total_revenue) DESC, country NULLS LAST)::INTEGER AS sort_no
FROM country_partials p
GROUP BY country
