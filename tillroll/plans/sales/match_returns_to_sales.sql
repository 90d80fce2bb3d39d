-- uses: line_feed as feed, movements
SELECT r.line_id AS return_line_id, r.customer_id, r.stock_code, r.units AS units_returned,
       s.line_id AS sale_line_id, s.units AS units_sold,
       (r.invoice_date::DATE - s.invoice_date::DATE)::INTEGER AS days_to_return
FROM (SELECT * FROM movements WHERE is_return) r
LEFT JOIN (SELECT * FROM movements WHERE NOT is_return AND customer_id <> 'Unknown') s
       ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.invoice_date DESC, s.line_id DESC) = 1
