SELECT * FROM clean_baskets
