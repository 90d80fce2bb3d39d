-- uses: line_feed as feed, sales
SELECT * FROM sales ANTI JOIN stored_transactions USING (invoice_no, stock_code)
