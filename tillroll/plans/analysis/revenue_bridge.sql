WITH months AS (
    SELECT country, stock_code, date_trunc('month', invoice_date)::DATE AS month_start,
           (sum(total_amount) * 100)::HUGEINT AS cents, sum(quantity) AS units
    FROM stored_transactions
    WHERE invoice_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
), before AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months
), sums AS (
    SELECT coalesce(m.country, b.country) AS country, coalesce(m.month_start, b.month_start) AS month_start,
           coalesce(sum(b.cents), 0) AS previous_revenue,
           coalesce(sum(m.cents), 0) AS revenue,
           coalesce(sum(m.cents) FILTER (b.units IS NULL), 0) AS gained_revenue,
           coalesce(sum(b.cents) FILTER (m.units IS NULL), 0) AS lost_revenue,
           coalesce(sum(sign(b.cents * (m.units - b.units))
                        * ((2 * abs(b.cents * (m.units - b.units)) + b.units) // (2 * b.units))), 0) AS volume_effect,
           revenue - previous_revenue - gained_revenue - volume_effect + lost_revenue AS price_effect
    FROM months m
    FULL JOIN before b
      ON m.country IS NOT DISTINCT FROM b.country AND m.stock_code = b.stock_code AND m.month_start = b.month_start
    GROUP BY 1, 2
)
SELECT country, month_start, (COLUMNS('revenue|effect')::DECIMAL(30, 0) * 0.01)::DECIMAL(24, 2)
FROM sums
WHERE month_start <= (SELECT max(month_start) FROM months)
