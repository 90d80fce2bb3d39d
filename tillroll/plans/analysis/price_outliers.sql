SELECT row_id, invoice_no, stock_code, unit_price, median_cents / 100 AS median_price,
       cents / median_cents AS price_ratio
FROM (
    SELECT *, (unit_price * 100)::BIGINT AS cents, median(cents) OVER (PARTITION BY stock_code) AS median_cents
    FROM stored_transactions
    WHERE unit_price > 0
)
WHERE cents > 3 * median_cents OR 3 * cents < median_cents
