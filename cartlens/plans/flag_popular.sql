SELECT product_id, popular FROM product_flags
