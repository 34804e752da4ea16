SELECT o.order_id, t.n_lines AS order_size
FROM (SELECT DISTINCT order_id FROM orders) o LEFT JOIN order_line_totals t USING (order_id)
