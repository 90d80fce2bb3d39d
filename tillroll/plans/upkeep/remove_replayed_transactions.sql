SELECT row_id, invoice_no, stock_code, quantity, invoice_date, total_amount, customer_id, inserted_at,
       count(*) OVER copies - 1 AS copies_removed
FROM stored_transactions
WINDOW copies AS (PARTITION BY invoice_no, stock_code)
QUALIFY row_id = min(row_id) OVER copies
