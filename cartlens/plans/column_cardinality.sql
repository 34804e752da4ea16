SELECT CAST(NULL AS INTEGER) AS department_id, 'product_id' AS "column", count(DISTINCT product_id) AS n_distinct FROM products
UNION ALL SELECT NULL, 'product_name', count(DISTINCT product_name) FROM products
UNION ALL SELECT NULL, 'aisle_id', count(DISTINCT aisle_id) FROM products
UNION ALL SELECT NULL, 'department_id', count(DISTINCT department_id) FROM products
UNION ALL SELECT department_id, 'product_id', count(DISTINCT product_id) FROM products GROUP BY department_id
UNION ALL SELECT department_id, 'product_name', count(DISTINCT product_name) FROM products GROUP BY department_id
UNION ALL SELECT department_id, 'aisle_id', count(DISTINCT aisle_id) FROM products GROUP BY department_id
