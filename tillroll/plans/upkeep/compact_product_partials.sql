SELECT date_trunc('month', inserted_at)::DATE AS load_month, stock_code, description, count(*) AS batch_rows,
       sum(total_qty_sold)::BIGINT AS total_qty_sold, sum(total_revenue)::DOUBLE AS total_revenue,
       sum(unique_buyers)::BIGINT AS unique_buyers, max(countries_reached) AS countries_reached,
       avg(avg_unit_price) AS avg_unit_price
FROM product_partials
GROUP BY ALL
