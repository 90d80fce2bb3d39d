WITH entries AS (
    SELECT customer_id, coalesce(invoice_date, inserted_at) AS active_at, total_amount, NULL AS total_spent
    FROM stored_transactions
    UNION ALL
    SELECT customer_id, last_purchase_date, NULL, total_spent FROM customer_partials
), judged AS (
    SELECT *, coalesce(
        customer_id <> 'Unknown' AND (max(active_at) OVER (PARTITION BY customer_id))::DATE
            < (SELECT max(inserted_at)::DATE - 365 FROM stored_transactions), false) AS has_expired
    FROM entries
)
SELECT if(has_expired, 'Unknown', customer_id) AS customer_id,
       count(total_amount) AS line_count, coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
       count(total_spent) AS partial_rows, coalesce(sum(total_spent), 0) AS total_spent
FROM judged
WHERE total_amount IS NOT NULL OR NOT has_expired
GROUP BY 1
