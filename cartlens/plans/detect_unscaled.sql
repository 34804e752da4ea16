SELECT upload_id, max(greatest(CASE WHEN n_dow_0 IS NULL OR isnan(n_dow_0) THEN NULL ELSE abs(n_dow_0) END, CASE WHEN n_dow_1 IS NULL OR isnan(n_dow_1) THEN NULL ELSE abs(n_dow_1) END, CASE WHEN n_dow_2 IS NULL OR isnan(n_dow_2) THEN NULL ELSE abs(n_dow_2) END, CASE WHEN n_dow_3 IS NULL OR isnan(n_dow_3) THEN NULL ELSE abs(n_dow_3) END, CASE WHEN n_dow_4 IS NULL OR isnan(n_dow_4) THEN NULL ELSE abs(n_dow_4) END, CASE WHEN n_dow_5 IS NULL OR isnan(n_dow_5) THEN NULL ELSE abs(n_dow_5) END, CASE WHEN n_dow_6 IS NULL OR isnan(n_dow_6) THEN NULL ELSE abs(n_dow_6) END, CASE WHEN n_hod_0 IS NULL OR isnan(n_hod_0) THEN NULL ELSE abs(n_hod_0) END, CASE WHEN n_hod_1 IS NULL OR isnan(n_hod_1) THEN NULL ELSE abs(n_hod_1) END, CASE WHEN n_hod_2 IS NULL OR isnan(n_hod_2) THEN NULL ELSE abs(n_hod_2) END, CASE WHEN n_hod_3 IS NULL OR isnan(n_hod_3) THEN NULL ELSE abs(n_hod_3) END, CASE WHEN n_hod_4 IS NULL OR isnan(n_hod_4) THEN NULL ELSE abs(n_hod_4) END, CASE WHEN n_hod_5 IS NULL OR isnan(n_hod_5) THEN NULL ELSE abs(n_hod_5) END, CASE WHEN n_hod_6 IS NULL OR isnan(n_hod_6) THEN NULL ELSE abs(n_hod_6) END, CASE WHEN n_hod_7 IS NULL OR isnan(n_hod_7) THEN NULL ELSE abs(n_hod_7) END, CASE WHEN n_hod_8 IS NULL OR isnan(n_hod_8) THEN NULL ELSE abs(n_hod_8) END, CASE WHEN n_hod_9 IS NULL OR isnan(n_hod_9) THEN NULL ELSE abs(n_hod_9) END, CASE WHEN n_hod_10 IS NULL OR isnan(n_hod_10) THEN NULL ELSE abs(n_hod_10) END, CASE WHEN n_hod_11 IS NULL OR isnan(n_hod_11) THEN NULL ELSE abs(n_hod_11) END, CASE WHEN n_hod_12 IS NULL OR isnan(n_hod_12) THEN NULL ELSE abs(n_hod_12) END, CASE WHEN n_hod_13 IS NULL OR isnan(n_hod_13) THEN NULL ELSE abs(n_hod_13) END, CASE WHEN n_hod_14 IS NULL OR isnan(n_hod_14) THEN NULL ELSE abs(n_hod_14) END, CASE WHEN n_hod_15 IS NULL OR isnan(n_hod_15) THEN NULL ELSE abs(n_hod_15) END, CASE WHEN n_hod_16 IS NULL OR isnan(n_hod_16) THEN NULL ELSE abs(n_hod_16) END, CASE WHEN n_hod_17 IS NULL OR isnan(n_hod_17) THEN NULL ELSE abs(n_hod_17) END, CASE WHEN n_hod_18 IS NULL OR isnan(n_hod_18) THEN NULL ELSE abs(n_hod_18) END, CASE WHEN n_hod_19 IS NULL OR isnan(n_hod_19) THEN NULL ELSE abs(n_hod_19) END, CASE WHEN n_hod_20 IS NULL OR isnan(n_hod_20) THEN NULL ELSE abs(n_hod_20) END, CASE WHEN n_hod_21 IS NULL OR isnan(n_hod_21) THEN NULL ELSE abs(n_hod_21) END, CASE WHEN n_hod_22 IS NULL OR isnan(n_hod_22) THEN NULL ELSE abs(n_hod_22) END, CASE WHEN n_hod_23 IS NULL OR isnan(n_hod_23) THEN NULL ELSE abs(n_hod_23) END, CASE WHEN order_size_mean IS NULL OR isnan(order_size_mean) THEN NULL ELSE abs(order_size_mean) END, CASE WHEN order_size_std IS NULL OR isnan(order_size_std) THEN NULL ELSE abs(order_size_std) END, CASE WHEN order_size_amax IS NULL OR isnan(order_size_amax) THEN NULL ELSE abs(order_size_amax) END, CASE WHEN order_size_amin IS NULL OR isnan(order_size_amin) THEN NULL ELSE abs(order_size_amin) END, CASE WHEN small IS NULL OR isnan(small) THEN NULL ELSE abs(small) END, CASE WHEN medium IS NULL OR isnan(medium) THEN NULL ELSE abs(medium) END, CASE WHEN large IS NULL OR isnan(large) THEN NULL ELSE abs(large) END, CASE WHEN xl IS NULL OR isnan(xl) THEN NULL ELSE abs(xl) END, CASE WHEN days_since_prior_order IS NULL OR isnan(days_since_prior_order) THEN NULL ELSE abs(days_since_prior_order) END, CASE WHEN reordered IS NULL OR isnan(reordered) THEN NULL ELSE abs(reordered) END, CASE WHEN organic IS NULL OR isnan(organic) THEN NULL ELSE abs(organic) END, CASE WHEN popular IS NULL OR isnan(popular) THEN NULL ELSE abs(popular) END, CASE WHEN prepared IS NULL OR isnan(prepared) THEN NULL ELSE abs(prepared) END, CASE WHEN dairy IS NULL OR isnan(dairy) THEN NULL ELSE abs(dairy) END, CASE WHEN gluten IS NULL OR isnan(gluten) THEN NULL ELSE abs(gluten) END, CASE WHEN snack IS NULL OR isnan(snack) THEN NULL ELSE abs(snack) END, CASE WHEN meat IS NULL OR isnan(meat) THEN NULL ELSE abs(meat) END, CASE WHEN fish IS NULL OR isnan(fish) THEN NULL ELSE abs(fish) END, CASE WHEN beverage IS NULL OR isnan(beverage) THEN NULL ELSE abs(beverage) END, CASE WHEN veg IS NULL OR isnan(veg) THEN NULL ELSE abs(veg) END)) AS max_abs,
    coalesce(max(greatest(CASE WHEN n_dow_0 IS NULL OR isnan(n_dow_0) THEN NULL ELSE abs(n_dow_0) END, CASE WHEN n_dow_1 IS NULL OR isnan(n_dow_1) THEN NULL ELSE abs(n_dow_1) END, CASE WHEN n_dow_2 IS NULL OR isnan(n_dow_2) THEN NULL ELSE abs(n_dow_2) END, CASE WHEN n_dow_3 IS NULL OR isnan(n_dow_3) THEN NULL ELSE abs(n_dow_3) END, CASE WHEN n_dow_4 IS NULL OR isnan(n_dow_4) THEN NULL ELSE abs(n_dow_4) END, CASE WHEN n_dow_5 IS NULL OR isnan(n_dow_5) THEN NULL ELSE abs(n_dow_5) END, CASE WHEN n_dow_6 IS NULL OR isnan(n_dow_6) THEN NULL ELSE abs(n_dow_6) END, CASE WHEN n_hod_0 IS NULL OR isnan(n_hod_0) THEN NULL ELSE abs(n_hod_0) END, CASE WHEN n_hod_1 IS NULL OR isnan(n_hod_1) THEN NULL ELSE abs(n_hod_1) END, CASE WHEN n_hod_2 IS NULL OR isnan(n_hod_2) THEN NULL ELSE abs(n_hod_2) END, CASE WHEN n_hod_3 IS NULL OR isnan(n_hod_3) THEN NULL ELSE abs(n_hod_3) END, CASE WHEN n_hod_4 IS NULL OR isnan(n_hod_4) THEN NULL ELSE abs(n_hod_4) END, CASE WHEN n_hod_5 IS NULL OR isnan(n_hod_5) THEN NULL ELSE abs(n_hod_5) END, CASE WHEN n_hod_6 IS NULL OR isnan(n_hod_6) THEN NULL ELSE abs(n_hod_6) END, CASE WHEN n_hod_7 IS NULL OR isnan(n_hod_7) THEN NULL ELSE abs(n_hod_7) END, CASE WHEN n_hod_8 IS NULL OR isnan(n_hod_8) THEN NULL ELSE abs(n_hod_8) END, CASE WHEN n_hod_9 IS NULL OR isnan(n_hod_9) THEN NULL ELSE abs(n_hod_9) END, CASE WHEN n_hod_10 IS NULL OR isnan(n_hod_10) THEN NULL ELSE abs(n_hod_10) END, CASE WHEN n_hod_11 IS NULL OR isnan(n_hod_11) THEN NULL ELSE abs(n_hod_11) END, CASE WHEN n_hod_12 IS NULL OR isnan(n_hod_12) THEN NULL ELSE abs(n_hod_12) END, CASE WHEN n_hod_13 IS NULL OR isnan(n_hod_13) THEN NULL ELSE abs(n_hod_13) END, CASE WHEN n_hod_14 IS NULL OR isnan(n_hod_14) THEN NULL ELSE abs(n_hod_14) END, CASE WHEN n_hod_15 IS NULL OR isnan(n_hod_15) THEN NULL ELSE abs(n_hod_15) END, CASE WHEN n_hod_16 IS NULL OR isnan(n_hod_16) THEN NULL ELSE abs(n_hod_16) END, CASE WHEN n_hod_17 IS NULL OR isnan(n_hod_17) THEN NULL ELSE abs(n_hod_17) END, CASE WHEN n_hod_18 IS NULL OR isnan(n_hod_18) THEN NULL ELSE abs(n_hod_18) END, CASE WHEN n_hod_19 IS NULL OR isnan(n_hod_19) THEN NULL ELSE abs(n_hod_19) END, CASE WHEN n_hod_20 IS NULL OR isnan(n_hod_20) THEN NULL ELSE abs(n_hod_20) END, CASE WHEN n_hod_21 IS NULL OR isnan(n_hod_21) THEN NULL ELSE abs(n_hod_21) END, CASE WHEN n_hod_22 IS NULL OR isnan(n_hod_22) THEN NULL ELSE abs(n_hod_22) END, CASE WHEN n_hod_23 IS NULL OR isnan(n_hod_23) THEN NULL ELSE abs(n_hod_23) END, CASE WHEN order_size_mean IS NULL OR isnan(order_size_mean) THEN NULL ELSE abs(order_size_mean) END, CASE WHEN order_size_std IS NULL OR isnan(order_size_std) THEN NULL ELSE abs(order_size_std) END, CASE WHEN order_size_amax IS NULL OR isnan(order_size_amax) THEN NULL ELSE abs(order_size_amax) END, CASE WHEN order_size_amin IS NULL OR isnan(order_size_amin) THEN NULL ELSE abs(order_size_amin) END, CASE WHEN small IS NULL OR isnan(small) THEN NULL ELSE abs(small) END, CASE WHEN medium IS NULL OR isnan(medium) THEN NULL ELSE abs(medium) END, CASE WHEN large IS NULL OR isnan(large) THEN NULL ELSE abs(large) END, CASE WHEN xl IS NULL OR isnan(xl) THEN NULL ELSE abs(xl) END, CASE WHEN days_since_prior_order IS NULL OR isnan(days_since_prior_order) THEN NULL ELSE abs(days_since_prior_order) END, CASE WHEN reordered IS NULL OR isnan(reordered) THEN NULL ELSE abs(reordered) END, CASE WHEN organic IS NULL OR isnan(organic) THEN NULL ELSE abs(organic) END, CASE WHEN popular IS NULL OR isnan(popular) THEN NULL ELSE abs(popular) END, CASE WHEN prepared IS NULL OR isnan(prepared) THEN NULL ELSE abs(prepared) END, CASE WHEN dairy IS NULL OR isnan(dairy) THEN NULL ELSE abs(dairy) END, CASE WHEN gluten IS NULL OR isnan(gluten) THEN NULL ELSE abs(gluten) END, CASE WHEN snack IS NULL OR isnan(snack) THEN NULL ELSE abs(snack) END, CASE WHEN meat IS NULL OR isnan(meat) THEN NULL ELSE abs(meat) END, CASE WHEN fish IS NULL OR isnan(fish) THEN NULL ELSE abs(fish) END, CASE WHEN beverage IS NULL OR isnan(beverage) THEN NULL ELSE abs(beverage) END, CASE WHEN veg IS NULL OR isnan(veg) THEN NULL ELSE abs(veg) END)) > 5, false) AS unscaled
FROM shopper_uploads GROUP BY upload_id
