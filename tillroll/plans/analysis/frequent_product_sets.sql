-- uses: basket_items
WITH RECURSIVE census AS (
    SELECT count(DISTINCT invoice_no) AS everything, greatest(5, (everything + 499) // 500) AS needed
    FROM basket_items
), frequent AS (
    SELECT * FROM basket_items WHERE baskets >= (SELECT needed FROM census)
), occurrences AS (
    SELECT invoice_no, [stock_code] AS stock_codes, baskets AS basket_count FROM frequent
    UNION ALL
    SELECT o.invoice_no, list_append(stock_codes, stock_code),
           count(*) OVER (PARTITION BY stock_codes, stock_code)
    FROM occurrences o
    JOIN frequent f ON f.invoice_no = o.invoice_no AND stock_code > stock_codes[-1]
    WHERE len(stock_codes) < 5 AND basket_count >= (SELECT needed FROM census)
)
SELECT DISTINCT stock_codes, len(stock_codes)::INTEGER AS set_size, basket_count,
       basket_count / (SELECT everything FROM census) AS support
FROM occurrences
WHERE len(stock_codes) > 1 AND basket_count >= (SELECT needed FROM census)
