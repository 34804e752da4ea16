"""Data profiling: table sizes, catalogue cardinality, shares, histograms, top lists.

Line-level questions are answered by aggregating the lines per product first
and joining the small result to the dimensions, never by joining every line.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import organic_flag
from cartlens.operators.products import line_counts_by_product

log = logging.getLogger(__name__)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dataset_summary(tables: dict[str, DataFrame], orders_table: str = "shop_orders") -> DataFrame:
    """``item, value``: the stored row count of each table, and distinct users."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("item"), "value")
        for name, df in tables.items()
    ]
    users = tables[orders_table].agg(F.count_distinct("user_id").alias("value"))
    parts.append(users.select(F.lit("users").alias("item"), "value"))
    return union_all(parts)


def column_cardinality(products: DataFrame) -> DataFrame:
    """Distinct non-NULL values per catalogue column, overall and per department.

    Overall rows have a NULL ``department_id``.  Names compare exactly.
    """
    overall_cols = ["product_id", "product_name", "aisle_id", "department_id"]
    overall = products.agg(*[F.count_distinct(c).alias(c) for c in overall_cols]).unpivot(
        [], overall_cols, "column", "n_distinct"
    )
    overall = overall.select(F.lit(None).cast("int").alias("department_id"), "column", "n_distinct")
    dept_cols = ["product_id", "product_name", "aisle_id"]
    per_dept = (
        products.groupBy("department_id")
        .agg(*[F.count_distinct(c).alias(c) for c in dept_cols])
        .unpivot(["department_id"], dept_cols, "column", "n_distinct")
    )
    return overall.unionByName(per_dept)


def organic_share(products: DataFrame) -> DataFrame:
    """One row: ``n_products``, ``n_organic`` and their ratio ``share``."""
    return products.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(organic_flag("product_name")).cast("bigint").alias("n_organic"),
    ).withColumn("share", F.col("n_organic") / F.col("n_products"))


def aisle_department_check(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per aisle id of the catalogue: departments holding a sold product of it.

    ``single`` is true when that number is exactly 1.
    """
    sold = products.join(line_counts_by_product(lines), "product_id", "left")
    return (
        sold.groupBy("aisle_id")
        .agg(F.count_distinct(F.when(F.col("n_orders") > 0, F.col("department_id"))).alias("n_departments"))
        .withColumn("single", F.col("n_departments") == 1)
    )


def order_size_histogram(spark: SparkSession, sizes: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-NULL ``order_size`` values.

    Bins run from the smallest to the largest value, closed on the left, the
    last one also on the right.  A single distinct value spans ``v - 0.5`` to
    ``v + 0.5``.  Only the two range ends come back to the driver.
    """
    values = sizes.where(F.col("order_size").isNotNull()).select(F.col("order_size").cast("double").alias("x"))
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col("x")

    def edge(b):
        return F.lit(lo) + (b - F.lit(1)) * F.lit(width)

    guess = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    guess = F.greatest(guess, F.lit(1))
    # Floating division can land one bin off at an edge; settle it on the edges.
    fixed = F.when((guess > 1) & (x < edge(guess)), guess - 1).when(
        (guess < bins) & (x >= edge(guess + 1)), guess + 1
    ).otherwise(guess)
    counts = values.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            edge(b).alias("bin_lo"),
            (F.lit(lo) + b * F.lit(width)).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def top_aisles(products: DataFrame, aisles: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` aisle names with the most lines; ties by name in byte order."""
    per_product = line_counts_by_product(lines)
    per_aisle = (
        per_product.join(products.select("product_id", "aisle_id"), "product_id")
        .join(aisles, "aisle_id")
        .groupBy("aisle")
        .agg(F.sum("n_orders").alias("n"))
    )
    # Only the n rows that are left meet in one window.
    order = [F.desc("n"), F.asc("aisle")]
    return per_aisle.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "aisle", F.col("n").cast("bigint").alias("n")
    )


def preview_table(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the lowest ``order_id``, ordered, with types logged."""
    log.info("columns: %s", ", ".join(f"{c} {t}" for c, t in orders.dtypes))
    return orders.orderBy("order_id").limit(n)


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and their Spark SQL types."""
    return list(df.dtypes)


def top_products_pivot(
    top: DataFrame, products: DataFrame, departments: DataFrame, n: int = 7
) -> DataFrame:
    """Department by rank table of the top product names, NULL past a short list."""
    named = top.join(products.select("product_id", "product_name"), "product_id").join(
        departments, "department_id", "left"
    )
    wide = named.groupBy("department_id", "department").pivot("rank", list(range(1, n + 1))).agg(
        F.first("product_name")
    )
    return wide.select(
        "department_id", "department", *[F.col(str(r)).alias(f"rank_{r}") for r in range(1, n + 1)]
    )


def reorder_rates(departments: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, reordered lines and their share for every department.

    Lines are counted per product before they meet the catalogue, so a best seller is never
    shuffled line by line. The share is over lines that are known to be reorders or not.
    """
    by_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reordered") == 1).alias("n_reordered"),
        F.count("reordered").alias("n_known"),
    )
    sold = by_product.join(products.select("product_id", "department_id"), "product_id")
    totals = sold.groupBy("department_id").agg(*(F.sum(c).alias(c) for c in ("n_lines", "n_reordered", "n_known")))
    return departments.join(totals, "department_id", "left").select(
        "department_id",
        "department",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_reordered", F.lit(0)).alias("n_reordered"),
        F.try_divide("n_reordered", "n_known").alias("reorder_rate"),
    )


def order_gap_profile(orders: DataFrame) -> DataFrame:
    """Number, mean, range and quartiles of the days between each shopper's history orders.

    ``orders`` has one row per order. Missing gaps don't count; without any, all but ``n_gaps`` is NULL.
    """
    days = F.col("days_since_prior_order").cast("double")
    gap = F.when(~F.isnan(days), days)
    quartiles = {"gap_p25": 0.25, "gap_median": 0.5, "gap_p75": 0.75}
    return orders.where(F.col("eval_set") == "prior").groupBy("user_id").agg(
        F.count(gap).alias("n_gaps"),
        F.avg(gap).alias("gap_mean"),
        F.min(gap).alias("gap_min"),
        *(F.percentile(gap, q).alias(name) for name, q in quartiles.items()),
        F.max(gap).alias("gap_max"),
    )
