-- uses: stored_once
WITH totals (table_name, total) AS (
    SELECT 'stored_transactions', sum(total_amount) FROM stored_transactions
    UNION ALL SELECT 'country_partials', sum(total_revenue) FROM country_partials
    UNION ALL SELECT 'product_partials', sum(total_revenue) FROM product_partials
    UNION ALL SELECT 'kpi_partials', sum(total_revenue::TEXT::DECIMAL(24, 2)) FROM kpi_partials
    UNION ALL SELECT 'hour_partials', sum(total_revenue::TEXT::DECIMAL(24, 2)) FROM hour_partials
    UNION ALL SELECT 'month_partials', sum(total_revenue::TEXT::DECIMAL(24, 2)) FROM month_partials
    UNION ALL SELECT 'weekday_partials', sum(total_revenue::TEXT::DECIMAL(24, 2)) FROM weekday_partials
    UNION ALL SELECT 'customer_partials', sum(total_spent::TEXT::DECIMAL(24, 2)) FROM customer_partials
), both_sides AS (
    SELECT table_name,
           coalesce(total, 0)::DECIMAL(24, 2) AS stored_revenue,
           (
               SELECT coalesce(sum(total_amount), 0)
               FROM stored_once
               WHERE table_name <> 'customer_partials' OR customer_id <> 'Unknown'
           )::DECIMAL(24, 2) AS expected_revenue
    FROM totals
)
SELECT *, (stored_revenue - expected_revenue)::DECIMAL(24, 2) AS difference, difference = 0 AS agrees
FROM both_sides
