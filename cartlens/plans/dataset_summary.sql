SELECT 'shop_orders' AS item, count(*) AS value FROM shop_orders
UNION ALL SELECT 'order_products_prior', count(*) FROM order_products_prior
UNION ALL SELECT 'order_products_train', count(*) FROM order_products_train
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM shop_orders
