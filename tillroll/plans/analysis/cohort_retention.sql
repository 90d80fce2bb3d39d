-- uses: purchases
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month FROM purchases GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(total_amount)::DOUBLE AS revenue
FROM purchases
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
