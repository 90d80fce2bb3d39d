-- uses: merge_new_transactions
SELECT date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) FILTER (origin = 'stored') AS stored_lines, count(*) FILTER (origin = 'new') AS added_lines,
       sum(total_amount) AS revenue, bool_or(origin = 'new') AS rewritten
FROM merge_new_transactions
GROUP BY ALL
