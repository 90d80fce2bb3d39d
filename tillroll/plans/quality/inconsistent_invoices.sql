-- uses: line_feed as feed, sales
SELECT invoice_no, count(*) AS line_count, sum(total_amount)::DOUBLE AS invoice_amount,
       count(DISTINCT [customer_id]) AS customer_count, count(DISTINCT [country]) AS country_count,
       count(DISTINCT [invoice_date]) AS date_count
FROM sales
GROUP BY invoice_no
HAVING count(DISTINCT (customer_id, country, invoice_date)) > 1
