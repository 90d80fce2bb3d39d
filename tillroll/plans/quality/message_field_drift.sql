-- uses: json_messages
SELECT key AS member_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       key IN (
           'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'
       ) AS is_declared
FROM (
    SELECT msg_offset, member.key, member.type
    FROM json_messages, json_each(object) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_offset, member.key)
)
GROUP BY ALL
