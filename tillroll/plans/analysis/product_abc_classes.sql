WITH ranked AS (
    SELECT stock_code, sum(total_amount) AS amount, row_number() OVER best_first AS rank_no,
           sum(sum(total_amount)) OVER best_first AS so_far, sum(sum(total_amount)) OVER () AS whole
    FROM stored_transactions
    WHERE total_amount > 0
    GROUP BY stock_code
    WINDOW best_first AS (ORDER BY sum(total_amount) DESC, stock_code)
)
SELECT stock_code, amount::DOUBLE AS revenue, rank_no, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
