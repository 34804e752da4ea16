SELECT count(*) AS n_products, CAST(sum(organic) AS BIGINT) AS n_organic,
    CAST(sum(organic) AS DOUBLE) / count(*) AS share
FROM product_flags
