-- uses: line_feed as feed, judged_lines, stored_once
SELECT invoice_no, stock_code,
       coalesce(n.quantity, s.quantity) AS quantity,
       coalesce(n.unit_price, s.unit_price)::DOUBLE AS unit_price,
       coalesce(n.total_amount, s.total_amount)::DOUBLE AS total_amount,
       CASE WHEN s.row_id IS NULL THEN 'inserted'
            WHEN n.quantity <> s.quantity OR n.unit_price <> s.unit_price OR n.total_amount <> s.total_amount
            THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored_once s
FULL JOIN (
    SELECT * FROM judged_lines WHERE is_valid
    QUALIFY line_id = max(line_id) OVER (PARTITION BY invoice_no, stock_code)
) n USING (invoice_no, stock_code)
