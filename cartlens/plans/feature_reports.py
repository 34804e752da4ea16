"""Feature-side reports, each a function of ``(spark, data_dir)``.

Each reads the raw tables below ``data_dir`` with declared schemas and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartlens.config import FeatureConfig
from cartlens.operators import baskets as B
from cartlens.operators import products as P
from cartlens.operators import profiling as R
from cartlens.plans.frames import FeatureFrames
from cartlens.sources.tables import load_report, load_tables

log = logging.getLogger(__name__)

# Department names counted as grocery in the department profile.
GROCERY_DEPARTMENTS = (
    "greengrocer",
    "chiller",
    "larder",
    "oven",
    "cellar",
    "freezer hall",
    "deli counter",
    "drinks",
    "sweets",
    "breakfast",
    "world foods",
    "bulk bin",
    "condiments",
    "snacking",
    "tins jars",
)


def frames(spark: SparkSession, data_dir: str, config: FeatureConfig | None = None) -> FeatureFrames:
    return FeatureFrames.load(spark, data_dir, config)


def load_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read per raw table, and the missing gaps of the order table."""
    return load_report(load_tables(spark, data_dir))


def union_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames(spark, data_dir).lines


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return B.enrich_lines(f.lines, f.orders, f.tables.products, f.tables.aisles)


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return P.product_order_counts(f.tables.products, f.lines)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames(spark, data_dir).top


def flag_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return P.flag_popular(f.tables.products, f.top)


def flag_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flag_organic(frames(spark, data_dir).tables.products)


def flag_aisle_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = frames(spark, data_dir).tables
    return P.flag_aisle_categories(t.aisles, t.aisle_categories)


def flag_grocery_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = frames(spark, data_dir).tables
    return P.flag_grocery_departments(t.products, t.departments, GROCERY_DEPARTMENTS)


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return B.order_sizes(f.orders, f.lines)


def size_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return B.size_categories(f.orders, f.lines)


def split_history_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.split_history_target(frames(spark, data_dir).orders)


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames(spark, data_dir).baskets


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = frames(spark, data_dir).cleaned
    report = cleaned.report().first()
    log.info("removed %d of %d baskets with missing values", report["n_removed"], report["n_input"])
    return cleaned.kept


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.select_features(frames(spark, data_dir).cleaned.kept)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = frames(spark, data_dir).tables
    names = ["shop_orders", "order_products_prior", "order_products_train", "products", "aisles", "departments"]
    return R.dataset_summary({name: getattr(t, name) for name in names})


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.column_cardinality(frames(spark, data_dir).tables.products)


def organic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.organic_share(frames(spark, data_dir).tables.products)


def aisle_department_check(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return R.aisle_department_check(f.tables.products, f.lines)


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return R.order_size_histogram(spark, B.order_sizes(f.orders, f.lines))


def top_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return R.top_aisles(f.tables.products, f.tables.aisles, f.lines)


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview_table(frames(spark, data_dir).orders)


def top_products_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return R.top_products_pivot(f.top, f.tables.products, f.tables.departments)


def column_types(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Names and types of the order table's columns."""
    return R.column_types(frames(spark, data_dir).orders)


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each department's sales are repeat purchases."""
    f = frames(spark, data_dir)
    return R.reorder_rates(f.tables.departments, f.tables.products, f.lines)


def order_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each shopper orders."""
    return R.order_gap_profile(frames(spark, data_dir).orders)
