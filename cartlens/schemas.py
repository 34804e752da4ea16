"""Declared schemas of every input table."""

from __future__ import annotations

from pyspark.sql import types as T

from cartlens.config import SHOPPER_FEATURES

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

AISLES = T.StructType([T.StructField("aisle_id", T.IntegerType()), T.StructField("aisle", T.StringType())])

DEPARTMENTS = T.StructType(
    [T.StructField("department_id", T.IntegerType()), T.StructField("department", T.StringType())]
)

AISLE_CATEGORIES = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("aisle", T.StringType())]
)

ORDER_TYPE_DESCRIPTIONS = T.StructType(
    [
        T.StructField("label", T.IntegerType()),
        T.StructField("desc", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("habit", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("health", T.IntegerType()),
        T.StructField("time", T.IntegerType()),
        T.StructField("veg", T.BooleanType()),
        T.StructField("gf", T.BooleanType()),
        T.StructField("xlac", T.BooleanType()),
        T.StructField("jon", T.BooleanType()),
    ]
)

SHOPPER_UPLOADS = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("user_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in SHOPPER_FEATURES]
    + [T.StructField("label", T.IntegerType())]
)

# Raw tables of the feature job, by table name.
RAW_TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "aisle_categories": AISLE_CATEGORIES,
}

# Tables of the scoring side, by table name.
SCORING_TABLES = {
    "order_type_descriptions": ORDER_TYPE_DESCRIPTIONS,
    "scenarios": SCENARIOS,
    "shopper_uploads": SHOPPER_UPLOADS,
}

ALL_TABLES = {**RAW_TABLES, **SCORING_TABLES}
