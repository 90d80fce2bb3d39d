-- uses: stored_once
SELECT ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][day_of_week] AS jour,
       day_of_week, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS transaction_count,
       avg(total_amount) AS avg_order_value,
       row_number() OVER (ORDER BY day_of_week NULLS LAST)::INTEGER AS sort_no
FROM (SELECT *, (dayofweek(invoice_date) + 1)::INTEGER AS day_of_week FROM stored_once)
GROUP BY day_of_week
