-- uses: line_feed as feed, judged_lines
SELECT invoice_no, stock_code, line_id, quantity, unit_price::DOUBLE AS unit_price, invoice_date,
       total_amount::DOUBLE AS total_amount, NOT is_first AS recovered
FROM judged_lines
WHERE is_valid
QUALIFY line_id = min(line_id) OVER (PARTITION BY invoice_no, stock_code)
