SELECT grouping(country, month_start, day_of_week)::INTEGER AS rollup_level, country, month_start, day_of_week,
       sum(total_amount)::DOUBLE AS revenue, count(*) AS line_count,
       count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *, date_trunc('month', invoice_date)::DATE AS month_start,
           (dayofweek(invoice_date) + 1)::INTEGER AS day_of_week
    FROM stored_transactions
)
GROUP BY CUBE (country, month_start, day_of_week)
HAVING count(*) > 0
