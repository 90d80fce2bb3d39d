SELECT batch_id, count(*) AS copies,
       (sum(total_transactions) FILTER (copy_no > 1))::BIGINT AS surplus_transactions,
       sum(total_revenue) FILTER (copy_no > 1) AS surplus_revenue,
       min(computed_at) AS first_computed_at, max(computed_at) AS last_computed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY batch_id ORDER BY computed_at, total_transactions, total_revenue
    ) AS copy_no
    FROM kpi_partials
)
GROUP BY batch_id
HAVING count(*) > 1
