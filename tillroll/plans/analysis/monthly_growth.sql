WITH months AS (
    SELECT country, date_trunc('month', invoice_date)::DATE AS month_start, sum(total_amount) AS amount
    FROM stored_transactions
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.country, m.month_start, m.amount::DOUBLE AS revenue,
       pm.amount::DOUBLE AS previous_month_revenue, py.amount::DOUBLE AS previous_year_revenue,
       revenue / nullif(previous_month_revenue, 0) AS month_ratio,
       revenue / nullif(previous_year_revenue, 0) AS year_ratio,
       sum(m.amount) OVER (PARTITION BY m.country, year(m.month_start) ORDER BY m.month_start)::DOUBLE
           AS year_to_date
FROM months m
LEFT JOIN months pm
       ON pm.country IS NOT DISTINCT FROM m.country AND pm.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months py
       ON py.country IS NOT DISTINCT FROM m.country AND py.month_start = m.month_start - INTERVAL 1 YEAR
