SELECT * FROM orders ORDER BY order_id LIMIT 5
