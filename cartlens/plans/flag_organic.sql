SELECT product_id, organic FROM product_flags
