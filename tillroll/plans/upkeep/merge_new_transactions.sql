-- uses: new_sales
SELECT 'stored' AS origin, row_id AS source_id, invoice_no, stock_code, quantity, invoice_date,
       total_amount::DOUBLE AS total_amount
FROM stored_transactions
UNION ALL
SELECT 'new', line_id, invoice_no, stock_code, quantity, invoice_date, total_amount::DOUBLE FROM new_sales
