-- uses: purchases
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap_days,
       max(gap)::INTEGER AS max_gap_days, (max(latest) - max(sale_date))::INTEGER AS days_since_last,
       days_since_last > 2 * median_gap_days AS overdue
FROM (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap,
           max(sale_date) OVER () AS latest
    FROM (SELECT DISTINCT customer_id, sale_date FROM purchases)
)
GROUP BY customer_id
HAVING count(*) > 1
