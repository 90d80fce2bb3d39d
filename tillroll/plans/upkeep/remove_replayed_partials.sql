WITH written (table_name, batch_id, row_id, revenue, line_count, grouped_by, computed_at) AS (
    SELECT 'kpi_partials', batch_id, NULL, total_revenue, total_transactions, []::VARCHAR[], computed_at FROM kpi_partials
    UNION ALL
    SELECT 'country_batches', batch_id, row_id, total_revenue, invoice_count, [country], NULL FROM country_batches
    UNION ALL
    SELECT 'product_batches', batch_id, row_id, total_revenue, NULL, [stock_code, description], NULL FROM product_batches
    UNION ALL
    SELECT 'month_batches', batch_id, row_id, total_revenue, invoice_count, [sale_year, sale_month]::VARCHAR[], NULL
    FROM month_batches
    UNION ALL
    SELECT 'slot_batches', batch_id, row_id, total_revenue, transaction_count, [report, slot::VARCHAR], NULL
    FROM slot_batches
    UNION ALL
    SELECT 'customer_batches', batch_id, row_id, total_spent, total_orders, [customer_id, country], NULL
    FROM customer_batches
)
SELECT table_name, batch_id, row_id, revenue, line_count, count(*) OVER copies - 1 AS copies_removed
FROM written
WINDOW copies AS (PARTITION BY table_name, batch_id, grouped_by)
QUALIFY row_number() OVER (copies ORDER BY row_id, computed_at, line_count, revenue) = 1
