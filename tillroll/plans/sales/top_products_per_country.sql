-- uses: line_feed as feed, sales
SELECT country, stock_code,
       row_number() OVER (PARTITION BY country ORDER BY sum(total_amount) DESC, stock_code)::INTEGER AS rank_no,
       sum(total_amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DOUBLE / nullif(sum(sum(total_amount)) OVER (PARTITION BY country), 0) AS revenue_share
FROM sales
GROUP BY country, stock_code
QUALIFY rank_no <= 10
