SELECT stock_code, description, sum(total_qty_sold)::BIGINT AS total_qty_sold,
       sum(total_revenue)::DOUBLE AS total_revenue, avg(avg_unit_price) AS avg_unit_price,
       sum(unique_buyers)::BIGINT AS unique_buyers, max(countries_reached) AS countries_reached,
       row_number() OVER (
           ORDER BY sum(p.total_revenue) DESC, stock_code, description NULLS LAST
       )::INTEGER AS sort_no
FROM product_partials p
GROUP BY stock_code, description
QUALIFY sort_no <= 200
