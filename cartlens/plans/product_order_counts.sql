SELECT p.product_id, c.n_orders FROM products p LEFT JOIN product_counts c USING (product_id)
