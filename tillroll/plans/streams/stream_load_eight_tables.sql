-- uses: message_feed as feed, sales
WITH totals (table_name, group_count, revenue, line_count, units) AS (
    SELECT 'retail_transactions', count(*), sum(total_amount), count(*), sum(quantity) FROM sales
    UNION ALL
    SELECT 'sales_by_country', count(DISTINCT [country]), sum(total_amount), count(*), sum(quantity) FROM sales
    UNION ALL
    SELECT 'sales_by_product', count(DISTINCT [stock_code, description]), sum(total_amount), NULL, sum(quantity)
    FROM sales
    UNION ALL
    SELECT 'kpis_global', 1, sum(total_amount), count(*), sum(quantity) FROM sales
    UNION ALL
    SELECT 'sales_by_hour', count(DISTINCT [hour_of_day]), sum(total_amount), count(*), NULL FROM sales
    UNION ALL
    SELECT 'sales_by_month', count(DISTINCT [sale_year, sale_month]), sum(total_amount), count(*), NULL FROM sales
    UNION ALL
    SELECT 'sales_by_dayofweek', count(DISTINCT [day_of_week]), sum(total_amount), count(*), NULL FROM sales
    UNION ALL
    SELECT 'customer_stats', count(DISTINCT [customer_id, country]), sum(total_amount), count(*), sum(quantity)
    FROM sales
    WHERE customer_id <> 'Unknown'
)
SELECT * REPLACE (revenue::DOUBLE AS revenue, units::BIGINT AS units) FROM totals
