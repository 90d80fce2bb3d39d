WITH calendar AS (
    SELECT country,
           unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM stored_transactions
    GROUP BY country
), days AS (
    SELECT c.country, sale_date, coalesce(sum(total_amount), 0) AS amount, count(row_id) AS line_count
    FROM calendar c
    LEFT JOIN stored_transactions t
           ON t.country IS NOT DISTINCT FROM c.country AND t.invoice_date::DATE = sale_date
    GROUP BY ALL
)
SELECT country, sale_date, amount::DOUBLE AS revenue, line_count,
       avg(amount) OVER (PARTITION BY country ORDER BY sale_date ROWS 6 PRECEDING) AS avg_7_days,
       sum(amount) OVER (PARTITION BY country ORDER BY sale_date)::DOUBLE AS running_revenue
FROM days
