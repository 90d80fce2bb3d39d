SELECT country, date_trunc('month', invoice_date)::DATE AS month_start,
       count(DISTINCT inserted_at::DATE) AS load_count, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DOUBLE AS revenue, avg(total_amount) AS avg_amount,
       min(total_amount)::DOUBLE AS min_amount, max(total_amount)::DOUBLE AS max_amount
FROM stored_transactions
GROUP BY ALL
