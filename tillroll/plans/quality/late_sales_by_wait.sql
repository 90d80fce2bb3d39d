-- uses: line_feed as feed, sales
WITH dated AS (SELECT * FROM sales WHERE invoice_date IS NOT NULL),
missed AS (
    SELECT wait_hours, count(line_id) AS sales, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
    FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 720]) AS wait_hours)
    LEFT JOIN dated ON epoch_us(received_at) - epoch_us(invoice_date) > wait_hours * 3600000000
    GROUP BY wait_hours
)
SELECT wait_hours, sales AS missed_sales, sales / nullif((SELECT count(*) FROM dated), 0) AS sales_share,
       revenue AS missed_revenue,
       revenue / nullif((SELECT sum(total_amount) FROM dated), 0)::DOUBLE AS revenue_share
FROM missed
