SELECT t.department_id, d.department,
    max(CASE WHEN t.rank = 1 THEN p.product_name END) AS rank_1,
    max(CASE WHEN t.rank = 2 THEN p.product_name END) AS rank_2,
    max(CASE WHEN t.rank = 3 THEN p.product_name END) AS rank_3,
    max(CASE WHEN t.rank = 4 THEN p.product_name END) AS rank_4,
    max(CASE WHEN t.rank = 5 THEN p.product_name END) AS rank_5,
    max(CASE WHEN t.rank = 6 THEN p.product_name END) AS rank_6,
    max(CASE WHEN t.rank = 7 THEN p.product_name END) AS rank_7
FROM top t JOIN products p USING (product_id) LEFT JOIN departments d ON d.department_id = t.department_id
GROUP BY t.department_id, d.department
