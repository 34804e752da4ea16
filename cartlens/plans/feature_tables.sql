-- Shared DuckDB definitions of the feature tables, over views named like the raw tables.
lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_train
),
orders AS (
    SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
        CASE WHEN isnan(days_since_prior_order) THEN NULL ELSE days_since_prior_order END
            AS days_since_prior_order
    FROM shop_orders
),
product_counts AS (
    SELECT product_id, count(*) AS n_orders FROM lines GROUP BY product_id
),
top_ranked AS (
    SELECT p.department_id, p.product_id, c.n_orders,
        CAST(row_number() OVER (PARTITION BY p.department_id
                                ORDER BY c.n_orders DESC, p.product_id) AS INTEGER) AS rank
    FROM products p JOIN product_counts c USING (product_id)
),
top AS (SELECT * FROM top_ranked WHERE rank <= 7),
popular_names AS (
    SELECT DISTINCT p.product_name FROM top t JOIN products p USING (product_id)
),
aisle_flags AS (
    SELECT a.aisle_id,
        coalesce(max(CASE WHEN m.category = 'prepared' THEN 1 ELSE 0 END), 0) AS prepared,
        coalesce(max(CASE WHEN m.category = 'dairy' THEN 1 ELSE 0 END), 0) AS dairy,
        coalesce(max(CASE WHEN m.category = 'gluten' THEN 1 ELSE 0 END), 0) AS gluten,
        coalesce(max(CASE WHEN m.category = 'snack' THEN 1 ELSE 0 END), 0) AS snack,
        coalesce(max(CASE WHEN m.category = 'meat' THEN 1 ELSE 0 END), 0) AS meat,
        coalesce(max(CASE WHEN m.category = 'fish' THEN 1 ELSE 0 END), 0) AS fish,
        coalesce(max(CASE WHEN m.category = 'beverage' THEN 1 ELSE 0 END), 0) AS beverage,
        coalesce(max(CASE WHEN m.category = 'veg' THEN 1 ELSE 0 END), 0) AS veg
    FROM aisles a LEFT JOIN aisle_categories m ON m.aisle = a.aisle
    GROUP BY a.aisle_id
),
product_flags AS (
    SELECT p.product_id,
        CASE WHEN contains(lower(p.product_name), 'organic') THEN 1 ELSE 0 END AS organic,
        CASE WHEN n.product_name IS NULL THEN 0 ELSE 1 END AS popular,
        f.prepared, f.dairy, f.gluten, f.snack, f.meat, f.fish, f.beverage, f.veg
    FROM products p
    LEFT JOIN popular_names n ON n.product_name = p.product_name
    LEFT JOIN aisle_flags f ON f.aisle_id = p.aisle_id
),
order_line_totals AS (
    SELECT l.order_id, count(*) AS n_lines,
        sum(f.prepared) AS s_prepared, count(f.prepared) AS k_prepared,
        sum(f.dairy) AS s_dairy, count(f.dairy) AS k_dairy,
        sum(f.gluten) AS s_gluten, count(f.gluten) AS k_gluten,
        sum(f.snack) AS s_snack, count(f.snack) AS k_snack,
        sum(f.meat) AS s_meat, count(f.meat) AS k_meat,
        sum(f.fish) AS s_fish, count(f.fish) AS k_fish,
        sum(f.beverage) AS s_beverage, count(f.beverage) AS k_beverage,
        sum(f.veg) AS s_veg, count(f.veg) AS k_veg,
        sum(l.reordered) AS s_reordered, count(l.reordered) AS k_reordered,
        sum(f.organic) AS s_organic, count(f.organic) AS k_organic,
        sum(f.popular) AS s_popular, count(f.popular) AS k_popular
    FROM lines l LEFT JOIN product_flags f USING (product_id)
    GROUP BY l.order_id
),
totals AS (
    SELECT t.*, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
        o.days_since_prior_order, o.order_id IS NOT NULL AS in_orders
    FROM order_line_totals t LEFT JOIN orders o USING (order_id)
),
baskets AS (
    SELECT order_id,
        CAST(s_prepared AS DOUBLE) / nullif(k_prepared, 0) AS prepared,
        CAST(s_dairy AS DOUBLE) / nullif(k_dairy, 0) AS dairy,
        CAST(s_gluten AS DOUBLE) / nullif(k_gluten, 0) AS gluten,
        CAST(s_snack AS DOUBLE) / nullif(k_snack, 0) AS snack,
        CAST(s_meat AS DOUBLE) / nullif(k_meat, 0) AS meat,
        CAST(s_fish AS DOUBLE) / nullif(k_fish, 0) AS fish,
        CAST(s_beverage AS DOUBLE) / nullif(k_beverage, 0) AS beverage,
        CAST(s_veg AS DOUBLE) / nullif(k_veg, 0) AS veg,
        CAST(s_reordered AS DOUBLE) / nullif(k_reordered, 0) AS reordered,
        CAST(s_organic AS DOUBLE) / nullif(k_organic, 0) AS organic,
        CAST(s_popular AS DOUBLE) / nullif(k_popular, 0) AS popular,
        user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
        CASE WHEN in_orders THEN n_lines END AS order_size,
        CASE WHEN NOT in_orders THEN NULL
             WHEN n_lines > 0 AND n_lines <= 5 THEN 'small'
             WHEN n_lines > 5 AND n_lines <= 10 THEN 'medium'
             WHEN n_lines > 10 AND n_lines <= 20 THEN 'large'
             WHEN n_lines > 20 AND n_lines <= 10000 THEN 'xl' END AS size_cat
    FROM totals
),
clean_baskets AS (
    SELECT * FROM baskets
    WHERE prepared IS NOT NULL AND dairy IS NOT NULL AND gluten IS NOT NULL AND snack IS NOT NULL
      AND meat IS NOT NULL AND fish IS NOT NULL AND beverage IS NOT NULL AND veg IS NOT NULL
      AND reordered IS NOT NULL AND organic IS NOT NULL AND popular IS NOT NULL
      AND user_id IS NOT NULL AND eval_set IS NOT NULL AND order_number IS NOT NULL
      AND order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL
      AND days_since_prior_order IS NOT NULL AND order_size IS NOT NULL AND size_cat IS NOT NULL
),
shopper_history AS (
    SELECT user_id, count(*) AS n_orders,
    count(*) FILTER (WHERE order_dow = 0) AS n_dow_0, count(*) FILTER (WHERE order_dow = 1) AS n_dow_1,
    count(*) FILTER (WHERE order_dow = 2) AS n_dow_2, count(*) FILTER (WHERE order_dow = 3) AS n_dow_3,
    count(*) FILTER (WHERE order_dow = 4) AS n_dow_4, count(*) FILTER (WHERE order_dow = 5) AS n_dow_5,
    count(*) FILTER (WHERE order_dow = 6) AS n_dow_6,
    count(*) FILTER (WHERE order_hour_of_day = 0) AS n_hod_0, count(*) FILTER (WHERE order_hour_of_day = 1) AS n_hod_1,
    count(*) FILTER (WHERE order_hour_of_day = 2) AS n_hod_2, count(*) FILTER (WHERE order_hour_of_day = 3) AS n_hod_3,
    count(*) FILTER (WHERE order_hour_of_day = 4) AS n_hod_4, count(*) FILTER (WHERE order_hour_of_day = 5) AS n_hod_5,
    count(*) FILTER (WHERE order_hour_of_day = 6) AS n_hod_6, count(*) FILTER (WHERE order_hour_of_day = 7) AS n_hod_7,
    count(*) FILTER (WHERE order_hour_of_day = 8) AS n_hod_8, count(*) FILTER (WHERE order_hour_of_day = 9) AS n_hod_9,
    count(*) FILTER (WHERE order_hour_of_day = 10) AS n_hod_10, count(*) FILTER (WHERE order_hour_of_day = 11) AS n_hod_11,
    count(*) FILTER (WHERE order_hour_of_day = 12) AS n_hod_12, count(*) FILTER (WHERE order_hour_of_day = 13) AS n_hod_13,
    count(*) FILTER (WHERE order_hour_of_day = 14) AS n_hod_14, count(*) FILTER (WHERE order_hour_of_day = 15) AS n_hod_15,
    count(*) FILTER (WHERE order_hour_of_day = 16) AS n_hod_16, count(*) FILTER (WHERE order_hour_of_day = 17) AS n_hod_17,
    count(*) FILTER (WHERE order_hour_of_day = 18) AS n_hod_18, count(*) FILTER (WHERE order_hour_of_day = 19) AS n_hod_19,
    count(*) FILTER (WHERE order_hour_of_day = 20) AS n_hod_20, count(*) FILTER (WHERE order_hour_of_day = 21) AS n_hod_21,
    count(*) FILTER (WHERE order_hour_of_day = 22) AS n_hod_22, count(*) FILTER (WHERE order_hour_of_day = 23) AS n_hod_23,
    avg(order_size) AS order_size_mean, stddev_samp(order_size) AS order_size_std,
    max(order_size) AS order_size_amax, min(order_size) AS order_size_amin,
    count(*) FILTER (WHERE size_cat = 'small') AS small, count(*) FILTER (WHERE size_cat = 'medium') AS medium,
    count(*) FILTER (WHERE size_cat = 'large') AS large, count(*) FILTER (WHERE size_cat = 'xl') AS xl
FROM clean_baskets WHERE eval_set = 'prior' GROUP BY user_id
),
composition AS (
    SELECT user_id,
    sum(days_since_prior_order * n_lines) / sum(CASE WHEN days_since_prior_order IS NOT NULL THEN n_lines END)
        AS days_since_prior_order,
    CAST(sum(s_reordered) AS DOUBLE) / nullif(sum(k_reordered), 0) AS reordered,
    CAST(sum(s_organic) AS DOUBLE) / nullif(sum(k_organic), 0) AS organic,
    CAST(sum(s_popular) AS DOUBLE) / nullif(sum(k_popular), 0) AS popular,
    CAST(sum(s_prepared) AS DOUBLE) / nullif(sum(k_prepared), 0) AS prepared,
    CAST(sum(s_dairy) AS DOUBLE) / nullif(sum(k_dairy), 0) AS dairy,
    CAST(sum(s_gluten) AS DOUBLE) / nullif(sum(k_gluten), 0) AS gluten,
    CAST(sum(s_snack) AS DOUBLE) / nullif(sum(k_snack), 0) AS snack,
    CAST(sum(s_meat) AS DOUBLE) / nullif(sum(k_meat), 0) AS meat,
    CAST(sum(s_fish) AS DOUBLE) / nullif(sum(k_fish), 0) AS fish,
    CAST(sum(s_beverage) AS DOUBLE) / nullif(sum(k_beverage), 0) AS beverage,
    CAST(sum(s_veg) AS DOUBLE) / nullif(sum(k_veg), 0) AS veg
FROM totals WHERE user_id IS NOT NULL GROUP BY user_id
)
