-- uses: judged_lines
SELECT *, NOT is_valid AS is_return, abs(quantity::BIGINT) AS units, abs(total_amount) AS amount
FROM judged_lines
WHERE is_first
  AND (is_valid OR (invoice_no LIKE 'C%' AND stock_code IS NOT NULL AND quantity <> 0 AND unit_price > 0))
