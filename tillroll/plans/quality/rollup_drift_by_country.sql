-- uses: bi_country, exact_country
SELECT coalesce(r.country, t.country) AS country,
       r.unique_customers AS reported_customers, t.unique_customers AS true_customers,
       r.unique_customers / t.unique_customers AS customer_ratio,
       r.avg_order_value AS reported_avg, t.avg_order_value AS true_avg,
       r.avg_order_value / nullif(t.avg_order_value, 0) AS avg_ratio
FROM bi_country r
FULL JOIN exact_country t ON r.country IS NOT DISTINCT FROM t.country
