-- uses: basket_items
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b
FROM basket_items a
JOIN basket_items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY ALL
