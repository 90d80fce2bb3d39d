SELECT * FROM stored_transactions
QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_no, stock_code)
