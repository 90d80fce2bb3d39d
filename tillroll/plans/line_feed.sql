SELECT *, line_id AS arrival FROM invoice_lines
