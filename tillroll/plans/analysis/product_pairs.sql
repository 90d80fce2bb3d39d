-- uses: basket_pairs
SELECT *, pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
       pair_baskets * (SELECT count(DISTINCT invoice_no) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE pair_baskets >= 5
