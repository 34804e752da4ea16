SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
    o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
    p.product_name, p.aisle_id, p.department_id, a.aisle
FROM lines l
LEFT JOIN orders o USING (order_id)
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
