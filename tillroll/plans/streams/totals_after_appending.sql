-- uses: message_feed as feed, sales
WITH old (table_name, revenue, line_count, units) AS (
    SELECT 'stored_transactions', sum(total_amount), count(*), sum(quantity) FROM stored_transactions
    UNION ALL
    SELECT 'country_partials', sum(total_revenue), sum(invoice_count), sum(total_units_sold) FROM country_partials
    UNION ALL
    SELECT 'product_partials', sum(total_revenue), NULL, sum(total_qty_sold) FROM product_partials
    UNION ALL
    SELECT 'kpi_partials', sum(total_revenue), sum(total_transactions), sum(total_units_sold) FROM kpi_partials
    UNION ALL
    SELECT 'hour_partials', sum(total_revenue), sum(transaction_count), NULL FROM hour_partials
    UNION ALL
    SELECT 'month_partials', sum(total_revenue), sum(invoice_count), NULL FROM month_partials
    UNION ALL
    SELECT 'weekday_partials', sum(total_revenue), sum(transaction_count), NULL FROM weekday_partials
    UNION ALL
    SELECT 'customer_partials', sum(total_spent), sum(total_orders), sum(total_units_bought) FROM customer_partials
)
SELECT table_name, revenue + new_revenue AS revenue,
       (line_count + new_lines)::BIGINT AS line_count, (units + new_units)::BIGINT AS units
FROM old, LATERAL (
    SELECT sum(total_amount) AS new_revenue, count(*) AS new_lines, sum(quantity) AS new_units
    FROM sales
    WHERE round(unit_price, 2) < 100000000 AND total_amount < 100000000
      AND (table_name <> 'customer_partials' OR customer_id <> 'Unknown')
)
