SELECT *, invoice_date::DATE AS sale_date
FROM stored_transactions
WHERE invoice_date IS NOT NULL AND customer_id <> 'Unknown'
