SELECT order_id, prepared, dairy, gluten, snack, meat, fish, beverage, veg, reordered, organic, popular,
    order_size
FROM clean_baskets
