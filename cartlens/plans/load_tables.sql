SELECT 'shop_orders' AS "table", count(*) AS n_rows,
    count(*) FILTER (WHERE days_since_prior_order IS NULL OR isnan(days_since_prior_order)) AS n_null_gap
FROM shop_orders
UNION ALL SELECT 'order_products_prior', count(*), 0 FROM order_products_prior
UNION ALL SELECT 'order_products_train', count(*), 0 FROM order_products_train
UNION ALL SELECT 'products', count(*), 0 FROM products
UNION ALL SELECT 'aisles', count(*), 0 FROM aisles
UNION ALL SELECT 'departments', count(*), 0 FROM departments
UNION ALL SELECT 'aisle_categories', count(*), 0 FROM aisle_categories
