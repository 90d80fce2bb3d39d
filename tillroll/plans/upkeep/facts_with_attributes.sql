-- uses: stored_once
SELECT row_id, invoice_no, quantity, total_amount, stock_code, product_name, customer_id,
       min(invoice_date) OVER (PARTITION BY customer_id) AS first_purchase,
       country, invoice_date::DATE AS sale_date, (dayofweek(invoice_date) + 1)::INTEGER AS day_of_week
FROM stored_once
LEFT JOIN (
    SELECT stock_code, description AS product_name
    FROM stored_once
    WHERE description <> ''
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
) USING (stock_code)
