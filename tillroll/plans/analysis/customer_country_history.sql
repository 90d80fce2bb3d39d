-- uses: purchases
WITH days AS (
    SELECT customer_id, sale_date, country
    FROM purchases
    WHERE country <> ''
    GROUP BY customer_id, sale_date, country
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY count(*) DESC, country) = 1
),
stretches AS (
    SELECT customer_id, country, count(*) AS purchase_days, min(sale_date) AS valid_from
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date)
                  - row_number() OVER (PARTITION BY customer_id, country ORDER BY sale_date) AS days_elsewhere
        FROM days
    )
    GROUP BY customer_id, country, days_elsewhere
)
SELECT customer_id, row_number() OVER history AS period_no, country, purchase_days, valid_from,
       lead(valid_from) OVER history - 1 AS valid_to
FROM stretches
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
