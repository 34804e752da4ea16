SELECT o.order_id, t.n_lines AS order_size,
    CASE WHEN t.n_lines > 0 AND t.n_lines <= 5 THEN 'small'
         WHEN t.n_lines > 5 AND t.n_lines <= 10 THEN 'medium'
         WHEN t.n_lines > 10 AND t.n_lines <= 20 THEN 'large'
         WHEN t.n_lines > 20 AND t.n_lines <= 10000 THEN 'xl' END AS size_cat
FROM (SELECT DISTINCT order_id FROM orders) o LEFT JOIN order_line_totals t USING (order_id)
