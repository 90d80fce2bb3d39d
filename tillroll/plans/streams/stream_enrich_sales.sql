-- uses: message_feed as feed, sales
SELECT msg_offset, invoice_no, stock_code, customer_id,
       unit_price::DOUBLE AS unit_price, total_amount::DOUBLE AS total_amount,
       (SELECT last(h.unit_price ORDER BY h.invoice_date, h.row_id) FROM stored_transactions h
        WHERE h.stock_code = s.stock_code AND h.invoice_date IS NOT NULL AND h.unit_price > 0) AS last_price,
       (SELECT max(h.invoice_date) FROM stored_transactions h
        WHERE h.customer_id = s.customer_id AND h.customer_id <> 'Unknown') AS last_purchase,
       CASE WHEN customer_id <> 'Unknown' THEN EXISTS (
           FROM stored_transactions h WHERE h.customer_id = s.customer_id AND h.stock_code = s.stock_code
       ) END AS bought_before
FROM sales s
