SELECT upload_id, count(*) AS n_rows, CAST(sum(CASE WHEN n_dow_0 IS NULL OR isnan(n_dow_0) THEN 1 ELSE 0 END + CASE WHEN n_dow_1 IS NULL OR isnan(n_dow_1) THEN 1 ELSE 0 END + CASE WHEN n_dow_2 IS NULL OR isnan(n_dow_2) THEN 1 ELSE 0 END + CASE WHEN n_dow_3 IS NULL OR isnan(n_dow_3) THEN 1 ELSE 0 END + CASE WHEN n_dow_4 IS NULL OR isnan(n_dow_4) THEN 1 ELSE 0 END + CASE WHEN n_dow_5 IS NULL OR isnan(n_dow_5) THEN 1 ELSE 0 END + CASE WHEN n_dow_6 IS NULL OR isnan(n_dow_6) THEN 1 ELSE 0 END + CASE WHEN n_hod_0 IS NULL OR isnan(n_hod_0) THEN 1 ELSE 0 END + CASE WHEN n_hod_1 IS NULL OR isnan(n_hod_1) THEN 1 ELSE 0 END + CASE WHEN n_hod_2 IS NULL OR isnan(n_hod_2) THEN 1 ELSE 0 END + CASE WHEN n_hod_3 IS NULL OR isnan(n_hod_3) THEN 1 ELSE 0 END + CASE WHEN n_hod_4 IS NULL OR isnan(n_hod_4) THEN 1 ELSE 0 END + CASE WHEN n_hod_5 IS NULL OR isnan(n_hod_5) THEN 1 ELSE 0 END + CASE WHEN n_hod_6 IS NULL OR isnan(n_hod_6) THEN 1 ELSE 0 END + CASE WHEN n_hod_7 IS NULL OR isnan(n_hod_7) THEN 1 ELSE 0 END + CASE WHEN n_hod_8 IS NULL OR isnan(n_hod_8) THEN 1 ELSE 0 END + CASE WHEN n_hod_9 IS NULL OR isnan(n_hod_9) THEN 1 ELSE 0 END + CASE WHEN n_hod_10 IS NULL OR isnan(n_hod_10) THEN 1 ELSE 0 END + CASE WHEN n_hod_11 IS NULL OR isnan(n_hod_11) THEN 1 ELSE 0 END + CASE WHEN n_hod_12 IS NULL OR isnan(n_hod_12) THEN 1 ELSE 0 END + CASE WHEN n_hod_13 IS NULL OR isnan(n_hod_13) THEN 1 ELSE 0 END + CASE WHEN n_hod_14 IS NULL OR isnan(n_hod_14) THEN 1 ELSE 0 END + CASE WHEN n_hod_15 IS NULL OR isnan(n_hod_15) THEN 1 ELSE 0 END + CASE WHEN n_hod_16 IS NULL OR isnan(n_hod_16) THEN 1 ELSE 0 END + CASE WHEN n_hod_17 IS NULL OR isnan(n_hod_17) THEN 1 ELSE 0 END + CASE WHEN n_hod_18 IS NULL OR isnan(n_hod_18) THEN 1 ELSE 0 END + CASE WHEN n_hod_19 IS NULL OR isnan(n_hod_19) THEN 1 ELSE 0 END + CASE WHEN n_hod_20 IS NULL OR isnan(n_hod_20) THEN 1 ELSE 0 END + CASE WHEN n_hod_21 IS NULL OR isnan(n_hod_21) THEN 1 ELSE 0 END + CASE WHEN n_hod_22 IS NULL OR isnan(n_hod_22) THEN 1 ELSE 0 END + CASE WHEN n_hod_23 IS NULL OR isnan(n_hod_23) THEN 1 ELSE 0 END + CASE WHEN order_size_mean IS NULL OR isnan(order_size_mean) THEN 1 ELSE 0 END + CASE WHEN order_size_std IS NULL OR isnan(order_size_std) THEN 1 ELSE 0 END + CASE WHEN order_size_amax IS NULL OR isnan(order_size_amax) THEN 1 ELSE 0 END + CASE WHEN order_size_amin IS NULL OR isnan(order_size_amin) THEN 1 ELSE 0 END + CASE WHEN small IS NULL OR isnan(small) THEN 1 ELSE 0 END + CASE WHEN medium IS NULL OR isnan(medium) THEN 1 ELSE 0 END + CASE WHEN large IS NULL OR isnan(large) THEN 1 ELSE 0 END + CASE WHEN xl IS NULL OR isnan(xl) THEN 1 ELSE 0 END + CASE WHEN days_since_prior_order IS NULL OR isnan(days_since_prior_order) THEN 1 ELSE 0 END + CASE WHEN reordered IS NULL OR isnan(reordered) THEN 1 ELSE 0 END + CASE WHEN organic IS NULL OR isnan(organic) THEN 1 ELSE 0 END + CASE WHEN popular IS NULL OR isnan(popular) THEN 1 ELSE 0 END + CASE WHEN prepared IS NULL OR isnan(prepared) THEN 1 ELSE 0 END + CASE WHEN dairy IS NULL OR isnan(dairy) THEN 1 ELSE 0 END + CASE WHEN gluten IS NULL OR isnan(gluten) THEN 1 ELSE 0 END + CASE WHEN snack IS NULL OR isnan(snack) THEN 1 ELSE 0 END + CASE WHEN meat IS NULL OR isnan(meat) THEN 1 ELSE 0 END + CASE WHEN fish IS NULL OR isnan(fish) THEN 1 ELSE 0 END + CASE WHEN beverage IS NULL OR isnan(beverage) THEN 1 ELSE 0 END + CASE WHEN veg IS NULL OR isnan(veg) THEN 1 ELSE 0 END) AS BIGINT) AS n_missing_cells,
    sum(CASE WHEN n_dow_0 IS NULL OR isnan(n_dow_0) THEN 1 ELSE 0 END + CASE WHEN n_dow_1 IS NULL OR isnan(n_dow_1) THEN 1 ELSE 0 END + CASE WHEN n_dow_2 IS NULL OR isnan(n_dow_2) THEN 1 ELSE 0 END + CASE WHEN n_dow_3 IS NULL OR isnan(n_dow_3) THEN 1 ELSE 0 END + CASE WHEN n_dow_4 IS NULL OR isnan(n_dow_4) THEN 1 ELSE 0 END + CASE WHEN n_dow_5 IS NULL OR isnan(n_dow_5) THEN 1 ELSE 0 END + CASE WHEN n_dow_6 IS NULL OR isnan(n_dow_6) THEN 1 ELSE 0 END + CASE WHEN n_hod_0 IS NULL OR isnan(n_hod_0) THEN 1 ELSE 0 END + CASE WHEN n_hod_1 IS NULL OR isnan(n_hod_1) THEN 1 ELSE 0 END + CASE WHEN n_hod_2 IS NULL OR isnan(n_hod_2) THEN 1 ELSE 0 END + CASE WHEN n_hod_3 IS NULL OR isnan(n_hod_3) THEN 1 ELSE 0 END + CASE WHEN n_hod_4 IS NULL OR isnan(n_hod_4) THEN 1 ELSE 0 END + CASE WHEN n_hod_5 IS NULL OR isnan(n_hod_5) THEN 1 ELSE 0 END + CASE WHEN n_hod_6 IS NULL OR isnan(n_hod_6) THEN 1 ELSE 0 END + CASE WHEN n_hod_7 IS NULL OR isnan(n_hod_7) THEN 1 ELSE 0 END + CASE WHEN n_hod_8 IS NULL OR isnan(n_hod_8) THEN 1 ELSE 0 END + CASE WHEN n_hod_9 IS NULL OR isnan(n_hod_9) THEN 1 ELSE 0 END + CASE WHEN n_hod_10 IS NULL OR isnan(n_hod_10) THEN 1 ELSE 0 END + CASE WHEN n_hod_11 IS NULL OR isnan(n_hod_11) THEN 1 ELSE 0 END + CASE WHEN n_hod_12 IS NULL OR isnan(n_hod_12) THEN 1 ELSE 0 END + CASE WHEN n_hod_13 IS NULL OR isnan(n_hod_13) THEN 1 ELSE 0 END + CASE WHEN n_hod_14 IS NULL OR isnan(n_hod_14) THEN 1 ELSE 0 END + CASE WHEN n_hod_15 IS NULL OR isnan(n_hod_15) THEN 1 ELSE 0 END + CASE WHEN n_hod_16 IS NULL OR isnan(n_hod_16) THEN 1 ELSE 0 END + CASE WHEN n_hod_17 IS NULL OR isnan(n_hod_17) THEN 1 ELSE 0 END + CASE WHEN n_hod_18 IS NULL OR isnan(n_hod_18) THEN 1 ELSE 0 END + CASE WHEN n_hod_19 IS NULL OR isnan(n_hod_19) THEN 1 ELSE 0 END + CASE WHEN n_hod_20 IS NULL OR isnan(n_hod_20) THEN 1 ELSE 0 END + CASE WHEN n_hod_21 IS NULL OR isnan(n_hod_21) THEN 1 ELSE 0 END + CASE WHEN n_hod_22 IS NULL OR isnan(n_hod_22) THEN 1 ELSE 0 END + CASE WHEN n_hod_23 IS NULL OR isnan(n_hod_23) THEN 1 ELSE 0 END + CASE WHEN order_size_mean IS NULL OR isnan(order_size_mean) THEN 1 ELSE 0 END + CASE WHEN order_size_std IS NULL OR isnan(order_size_std) THEN 1 ELSE 0 END + CASE WHEN order_size_amax IS NULL OR isnan(order_size_amax) THEN 1 ELSE 0 END + CASE WHEN order_size_amin IS NULL OR isnan(order_size_amin) THEN 1 ELSE 0 END + CASE WHEN small IS NULL OR isnan(small) THEN 1 ELSE 0 END + CASE WHEN medium IS NULL OR isnan(medium) THEN 1 ELSE 0 END + CASE WHEN large IS NULL OR isnan(large) THEN 1 ELSE 0 END + CASE WHEN xl IS NULL OR isnan(xl) THEN 1 ELSE 0 END + CASE WHEN days_since_prior_order IS NULL OR isnan(days_since_prior_order) THEN 1 ELSE 0 END + CASE WHEN reordered IS NULL OR isnan(reordered) THEN 1 ELSE 0 END + CASE WHEN organic IS NULL OR isnan(organic) THEN 1 ELSE 0 END + CASE WHEN popular IS NULL OR isnan(popular) THEN 1 ELSE 0 END + CASE WHEN prepared IS NULL OR isnan(prepared) THEN 1 ELSE 0 END + CASE WHEN dairy IS NULL OR isnan(dairy) THEN 1 ELSE 0 END + CASE WHEN gluten IS NULL OR isnan(gluten) THEN 1 ELSE 0 END + CASE WHEN snack IS NULL OR isnan(snack) THEN 1 ELSE 0 END + CASE WHEN meat IS NULL OR isnan(meat) THEN 1 ELSE 0 END + CASE WHEN fish IS NULL OR isnan(fish) THEN 1 ELSE 0 END + CASE WHEN beverage IS NULL OR isnan(beverage) THEN 1 ELSE 0 END + CASE WHEN veg IS NULL OR isnan(veg) THEN 1 ELSE 0 END) = 0 AS valid
FROM shopper_uploads GROUP BY upload_id
