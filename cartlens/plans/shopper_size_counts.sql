SELECT user_id, small, medium, large, xl
FROM shopper_history
