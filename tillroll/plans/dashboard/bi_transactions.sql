SELECT * EXCLUDE (inserted_at),
       year(invoice_date)::INTEGER AS sale_year, month(invoice_date)::INTEGER AS sale_month,
       dayofweek(invoice_date)::INTEGER AS day_of_week, hour(invoice_date)::INTEGER AS hour_of_day
FROM stored_transactions
WHERE total_amount > 0
