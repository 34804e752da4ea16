SELECT user_id, order_size_mean, order_size_std, order_size_amax, order_size_amin
FROM shopper_history
