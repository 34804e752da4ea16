SELECT user_id, count(days_since_prior_order) AS n_gaps, avg(days_since_prior_order) AS gap_mean,
    min(days_since_prior_order) AS gap_min,
    quantile_cont(days_since_prior_order, 0.25) AS gap_p25,
    quantile_cont(days_since_prior_order, 0.5) AS gap_median,
    quantile_cont(days_since_prior_order, 0.75) AS gap_p75,
    max(days_since_prior_order) AS gap_max
FROM orders WHERE eval_set = 'prior'
GROUP BY user_id
