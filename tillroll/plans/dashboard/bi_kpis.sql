SELECT sum(total_revenue) AS total_revenue, sum(total_transactions)::BIGINT AS total_transactions,
       sum(unique_customers)::BIGINT AS unique_customers, max(active_countries) AS active_countries,
       max(unique_products) AS unique_products, avg(avg_basket_value) AS avg_basket_value,
       max(max_order_value) AS max_order_value, sum(total_units_sold)::BIGINT AS total_units_sold,
       avg(revenue_per_customer) AS revenue_per_customer
FROM kpi_partials
