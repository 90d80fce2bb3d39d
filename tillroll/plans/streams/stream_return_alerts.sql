-- uses: line_feed as feed, movements
SELECT r.line_id AS return_line_id, r.received_at, r.customer_id, r.stock_code, r.units AS units_returned,
       coalesce(sum(s.units), 0)::BIGINT AS units_bought
FROM (SELECT * FROM movements WHERE is_return AND customer_id <> 'Unknown') r
LEFT JOIN (SELECT * FROM movements WHERE NOT is_return) s
       ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.line_id < r.line_id
      AND s.received_at BETWEEN r.received_at - INTERVAL 30 DAY AND r.received_at
GROUP BY ALL
HAVING units_returned > units_bought
