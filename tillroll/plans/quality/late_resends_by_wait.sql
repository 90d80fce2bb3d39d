WITH repeated AS (
    SELECT epoch_us(max(received_at)) - epoch_us(min(received_at)) AS delay
    FROM invoice_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY invoice_no, stock_code
    HAVING count(*) > 1
)
SELECT wait_hours, count(delay) AS missed_keys,
       count(delay) / nullif((SELECT count(*) FROM repeated), 0) AS keys_share
FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 720]) AS wait_hours)
LEFT JOIN repeated ON delay > wait_hours * 3600000000
GROUP BY wait_hours
