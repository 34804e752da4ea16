SELECT user_id, n_orders
FROM shopper_history
