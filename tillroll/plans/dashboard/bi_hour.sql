SELECT hour_of_day, sum(total_revenue) AS total_revenue,
       sum(transaction_count)::BIGINT AS transaction_count, avg(avg_order_value) AS avg_order_value,
       row_number() OVER (ORDER BY hour_of_day NULLS LAST)::INTEGER AS sort_no
FROM hour_partials
GROUP BY hour_of_day
