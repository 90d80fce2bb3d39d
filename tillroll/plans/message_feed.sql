-- uses: json_messages
SELECT *,
       msg_offset AS arrival,
       object ->> '$.InvoiceNo' AS invoice_no,
       object ->> '$.StockCode' AS stock_code,
       object ->> '$.Description' AS description,
       object ->> '$.Quantity' AS quantity,
       object ->> '$.InvoiceDate' AS invoice_date,
       object ->> '$.UnitPrice' AS unit_price,
       object ->> '$.CustomerID' AS customer_id,
       object ->> '$.Country' AS country
FROM json_messages
