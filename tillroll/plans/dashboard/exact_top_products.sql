-- uses: stored_once
SELECT stock_code, description, sum(quantity)::BIGINT AS total_qty_sold,
       sum(total_amount)::DOUBLE AS total_revenue, avg(unit_price) AS avg_unit_price,
       count(DISTINCT customer_id) AS unique_buyers, count(DISTINCT country) AS countries_reached,
       row_number() OVER (
           ORDER BY sum(total_amount) DESC, stock_code, description NULLS LAST
       )::INTEGER AS sort_no
FROM stored_once
GROUP BY stock_code, description
QUALIFY sort_no <= 200
