-- uses: message_feed as feed, sales
SELECT week_start, stock_code,
       row_number() OVER (PARTITION BY week_start ORDER BY sum(total_amount) DESC, stock_code)::INTEGER AS rank_no,
       sum(total_amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM (SELECT *, date_trunc('week', invoice_date)::DATE AS week_start FROM sales WHERE invoice_date IS NOT NULL)
GROUP BY week_start, stock_code
QUALIFY rank_no <= 10
