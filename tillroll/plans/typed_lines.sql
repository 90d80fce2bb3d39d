SELECT * REPLACE (
    try_cast(regexp_extract(quantity, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INTEGER) AS quantity,
    try_cast(
        regexp_extract(unit_price, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
        AS DECIMAL(18, 4)
    ) AS unit_price,
    CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
          AND NOT contains(invoice_date, '/0000 ')
         THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_date
)
FROM feed
