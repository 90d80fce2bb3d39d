SELECT sale_year, sale_month,
       CASE WHEN sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12
            THEN make_date(sale_year, sale_month, 1) END AS date_mois,
       sum(total_revenue) AS total_revenue, sum(invoice_count)::BIGINT AS invoice_count,
       sum(unique_customers)::BIGINT AS unique_customers, avg(avg_basket_value) AS avg_basket_value,
       row_number() OVER (ORDER BY sale_year NULLS LAST, sale_month NULLS LAST)::INTEGER AS sort_no
FROM month_partials
GROUP BY sale_year, sale_month
