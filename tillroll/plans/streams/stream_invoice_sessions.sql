WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (
        PARTITION BY invoice_no ORDER BY received_at
    ) + INTERVAL 30 MINUTE AS after_pause
    FROM invoice_lines
    WHERE invoice_no IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY invoice_no ORDER BY received_at) AS session_no
    FROM paused
)
SELECT invoice_no, min(received_at) AS session_start, max(received_at) AS last_received_at,
       count(*) AS line_count, count(DISTINCT stock_code) AS product_count
FROM numbered
GROUP BY invoice_no, session_no
