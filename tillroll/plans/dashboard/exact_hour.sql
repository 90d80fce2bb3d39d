-- uses: stored_once
SELECT hour_of_day, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS transaction_count,
       avg(total_amount) AS avg_order_value,
       row_number() OVER (ORDER BY hour_of_day NULLS LAST)::INTEGER AS sort_no
FROM (SELECT *, hour(invoice_date)::INTEGER AS hour_of_day FROM stored_once)
GROUP BY hour_of_day
