-- uses: basket_pairs
WITH RECURSIVE links AS (
    SELECT unnest([code_a, code_b]) AS stock_code, unnest([code_b, code_a]) AS other
    FROM basket_pairs
    WHERE pair_baskets >= 3 AND 10 * pair_baskets >= baskets_a + baskets_b - pair_baskets
), reach (stock_code, relative) AS (
    SELECT DISTINCT stock_code, stock_code FROM basket_items
    UNION
    SELECT reach.stock_code, other FROM reach JOIN links ON links.stock_code = relative
)
SELECT stock_code, min(relative) AS family_code, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.stock_code = reach.stock_code) AS link_count
FROM reach
GROUP BY stock_code
