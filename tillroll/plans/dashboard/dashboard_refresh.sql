-- uses: bi_transactions, bi_kpis, bi_country, bi_top_products, bi_month, bi_hour, bi_dayofweek, bi_top_customers
SELECT 'bi_transactions' AS dataset, least(count(*), 100000) AS row_count, NULL::DOUBLE AS revenue
FROM bi_transactions
UNION ALL SELECT 'bi_kpis', count(*), sum(total_revenue) FROM bi_kpis
UNION ALL SELECT 'bi_country', count(*), sum(total_revenue) FROM bi_country
UNION ALL SELECT 'bi_top_products', count(*), sum(total_revenue) FROM bi_top_products
UNION ALL SELECT 'bi_month', count(*), sum(total_revenue) FROM bi_month
UNION ALL SELECT 'bi_hour', count(*), sum(total_revenue) FROM bi_hour
UNION ALL SELECT 'bi_dayofweek', count(*), sum(total_revenue) FROM bi_dayofweek
UNION ALL SELECT 'bi_top_customers', count(*), sum(total_spent) FROM bi_top_customers
