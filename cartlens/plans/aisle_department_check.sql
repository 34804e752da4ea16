SELECT p.aisle_id, count(DISTINCT CASE WHEN c.n_orders > 0 THEN p.department_id END) AS n_departments,
    count(DISTINCT CASE WHEN c.n_orders > 0 THEN p.department_id END) = 1 AS single
FROM products p LEFT JOIN product_counts c USING (product_id)
GROUP BY p.aisle_id
