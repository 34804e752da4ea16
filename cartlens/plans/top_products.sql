SELECT department_id, rank, product_id, n_orders FROM top
