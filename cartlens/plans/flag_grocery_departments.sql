SELECT p.product_id, p.department_id,
    CASE WHEN d.department IN ('greengrocer', 'chiller', 'larder', 'oven', 'cellar', 'freezer hall',
        'deli counter', 'drinks', 'sweets', 'breakfast', 'world foods', 'bulk bin', 'condiments',
        'snacking', 'tins jars') THEN 1 ELSE 0 END AS grocery
FROM products p LEFT JOIN departments d USING (department_id)
