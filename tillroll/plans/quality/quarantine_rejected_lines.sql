-- uses: line_feed as feed, judged_lines
SELECT line_id,
       CASE WHEN NOT is_first THEN 'duplicate'
            WHEN coalesce(j.quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(j.unit_price, 0) <= 0 THEN 'bad_price'
            WHEN j.invoice_no IS NULL THEN 'missing_invoice_no'
            WHEN j.stock_code IS NULL THEN 'missing_stock_code'
            ELSE 'return' END AS reason,
       l.invoice_no, l.stock_code, l.quantity, l.unit_price
FROM invoice_lines l
JOIN judged_lines j USING (line_id)
WHERE NOT (is_first AND is_valid)
