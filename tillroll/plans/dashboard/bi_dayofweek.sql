SELECT ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][greatest(day_of_week, 0)] AS jour,
       day_of_week, sum(total_revenue) AS total_revenue,
       sum(transaction_count)::BIGINT AS transaction_count, avg(avg_order_value) AS avg_order_value,
       row_number() OVER (ORDER BY day_of_week NULLS LAST)::INTEGER AS sort_no
FROM weekday_partials
GROUP BY day_of_week
