SELECT country, count(*) AS order_count, avg(lines) AS avg_lines, avg(value) AS avg_value,
       quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.9) AS p90_value
FROM (
    SELECT country, count(*) AS lines, sum(total_amount)::DOUBLE AS value
    FROM stored_transactions
    GROUP BY country, invoice_no
)
GROUP BY country
