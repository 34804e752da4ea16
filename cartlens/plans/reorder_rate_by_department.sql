SELECT d.department_id, d.department, count(l.order_id) AS n_lines,
    CAST(count(CASE WHEN l.reordered = 1 THEN 1 END) AS BIGINT) AS n_reordered,
    count(CASE WHEN l.reordered = 1 THEN 1 END) / nullif(count(l.reordered), 0) AS reorder_rate
FROM departments d
LEFT JOIN (SELECT p.department_id, s.order_id, s.reordered FROM lines s JOIN products p USING (product_id)) l
    ON l.department_id = d.department_id
GROUP BY d.department_id, d.department
