SELECT sum(total_amount)::DOUBLE AS total_revenue, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT country) AS active_countries,
       count(DISTINCT stock_code) AS unique_products, avg(total_amount) AS avg_basket_value,
       max(total_amount)::DOUBLE AS max_order_value, min(total_amount)::DOUBLE AS min_order_value,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(total_amount)::DOUBLE / count(DISTINCT customer_id) AS revenue_per_customer
FROM sales
