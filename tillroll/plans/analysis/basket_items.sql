SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets
FROM (SELECT DISTINCT invoice_no, stock_code FROM stored_transactions)
