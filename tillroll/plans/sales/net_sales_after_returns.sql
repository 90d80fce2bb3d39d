-- uses: line_feed as feed, movements
SELECT stock_code,
       sum(if(is_return, 0, units))::BIGINT AS units_sold,
       sum(if(is_return, 0, amount))::DOUBLE AS gross_revenue,
       sum(if(is_return, units, 0))::BIGINT AS units_returned,
       sum(if(is_return, amount, 0))::DOUBLE AS returned_amount,
       sum(if(is_return, -amount, amount))::DOUBLE AS net_revenue,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM movements
GROUP BY stock_code
