SELECT (cell // 24 + 1)::INTEGER AS day_of_week, (cell % 24)::INTEGER AS hour_of_day,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue, count(row_id) AS line_count,
       count(DISTINCT invoice_no) AS order_count,
       revenue / nullif(sum(sum(total_amount)) OVER (), 0) AS revenue_share
FROM range(168) week (cell)
LEFT JOIN stored_transactions ON cell = dayofweek(invoice_date) * 24 + hour(invoice_date)
GROUP BY cell
