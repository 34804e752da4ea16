SELECT user_id, n_hod_0, n_hod_1, n_hod_2, n_hod_3, n_hod_4, n_hod_5, n_hod_6, n_hod_7, n_hod_8, n_hod_9, n_hod_10, n_hod_11, n_hod_12, n_hod_13, n_hod_14, n_hod_15, n_hod_16, n_hod_17, n_hod_18, n_hod_19, n_hod_20, n_hod_21, n_hod_22, n_hod_23
FROM shopper_history
