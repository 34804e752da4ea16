SELECT aisle_id, prepared, dairy, gluten, snack, meat, fish, beverage, veg FROM aisle_flags
