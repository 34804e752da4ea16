"""Reports for buyers and planners, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import demand as DE
from cartlens.operators.baskets import distinct_orders
from cartlens.operators.products import union_order_lines
from cartlens.sources.tables import RawTables, load_tables


def _lines(tables: RawTables) -> DataFrame:
    return union_order_lines(tables.order_products_prior, tables.order_products_train)


def forecast_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that each department must supply per weekday, with the same forecast for known orders beside their lines."""
    tables = load_tables(spark, data_dir)
    orders = distinct_orders(tables.shop_orders)
    lines = _lines(tables).select("order_id", "product_id").join(tables.products.select("product_id", "department_id"), "product_id")
    lines = lines.select("order_id", "department_id")
    history, coming, known = (orders.where(F.col("eval_set") == s) for s in ("prior", "test", "train"))

    actual = lines.join(known.select("order_id", "order_dow"), "order_id").groupBy("order_dow", "department_id").count()
    parts = [
        DE.expected_lines(coming, history, lines).withColumnRenamed("expected", "expected_lines"),
        DE.expected_lines(known, history, lines).withColumnRenamed("expected", "backtest_lines"),
        actual.withColumnRenamed("count", "actual_lines"),
    ]
    # Eight weekdays at most, null included.
    days = [r["order_dow"] for r in coming.unionByName(known).select("order_dow").distinct().collect()]
    if not days:
        return spark.createDataFrame(
            [], "department_id int, order_dow int, expected_lines double, backtest_lines double, actual_lines long"
        )
    every_day = F.explode(F.array(*(F.lit(d).cast("int") for d in days)))
    out = tables.departments.select("department_id", every_day.alias("order_dow"))
    for part in parts:
        part = part.withColumnRenamed("order_dow", "dow").withColumnRenamed("department_id", "department")
        same = (F.col("department_id") == F.col("department")) & F.col("order_dow").eqNullSafe(F.col("dow"))
        out = out.join(part, same, "left").drop("dow", "department")
    return out.fillna(0, subset=["expected_lines", "backtest_lines", "actual_lines"])


def product_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought together by at least one in 200 baskets."""
    return DE.association_rules(_lines(load_tables(spark, data_dir)))


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long shoppers of each department wait until they buy the same product again."""
    tables = load_tables(spark, data_dir)
    waits = DE.purchase_waits(distinct_orders(tables.shop_orders), _lines(tables), tables.products)
    return DE.survival_curves(waits)
