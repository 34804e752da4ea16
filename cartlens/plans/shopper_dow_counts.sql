SELECT user_id, n_dow_0, n_dow_1, n_dow_2, n_dow_3, n_dow_4, n_dow_5, n_dow_6
FROM shopper_history
