-- uses: stored_once
SELECT year(date_mois)::INTEGER AS sale_year, month(date_mois)::INTEGER AS sale_month, date_mois,
       sum(total_amount)::DOUBLE AS total_revenue, count(*) AS invoice_count,
       count(DISTINCT customer_id) AS unique_customers, avg(total_amount) AS avg_basket_value,
       row_number() OVER (ORDER BY date_mois NULLS LAST)::INTEGER AS sort_no
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS date_mois FROM stored_once)
GROUP BY date_mois
