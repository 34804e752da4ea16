"""Catalogue-level work: line counts, top products, product and aisle flags.

Flags are computed once per product and per aisle, never per line, and the
line table only meets them in one join later on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import CATEGORIES
from cartlens.functions.expressions import organic_flag


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """All lines of both line files, matched by column name, repeats kept."""
    return prior.unionByName(train)


def line_counts_by_product(lines: DataFrame) -> DataFrame:
    """Lines per product id, for every product id that has lines.

    A grouped count with map-side partial aggregation, so a product that holds
    a large share of all lines never reaches one task as raw rows.
    """
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))


def product_order_counts(products: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_id, n_orders`` for every catalogue product; NULL when never ordered."""
    return products.select("product_id").join(line_counts_by_product(lines), "product_id", "left")


def top_products(products: DataFrame, counts: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` most ordered products of each department.

    Ranked by ``n_orders`` descending, ties by the lower ``product_id``;
    products without lines are not ranked.  Catalyst plans the rank filter as
    a group limit below the shuffle, so each department ships at most ``n``
    rows per input partition.
    """
    sold = products.select("product_id", "department_id").join(
        counts.where(F.col("n_orders").isNotNull()), "product_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("department_id").orderBy(F.desc("n_orders"), F.asc("product_id"))
    )
    return (
        sold.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select("department_id", F.col("rank").cast("int").alias("rank"), "product_id", "n_orders")
    )


def popular_names(products: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct names of the top products of every department.

    At most ``n`` names per department, so this is a small table.
    """
    return (
        top.select("product_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("product_name")
        .distinct()
    )


def flag_popular(products: DataFrame, top: DataFrame) -> DataFrame:
    """``product_id, popular``: 1 when the exact name is a top name of any department.

    The match is on the name, so a namesake in another department, sold or
    not, is popular too.  The names are made distinct first so that rows are
    never multiplied.
    """
    names = popular_names(products, top).withColumn("popular", F.lit(1))
    return products.join(names, "product_name", "left").select(
        "product_id", F.coalesce(F.col("popular"), F.lit(0)).alias("popular")
    )


def flag_organic(products: DataFrame) -> DataFrame:
    """``product_id, organic`` for every product."""
    return products.select("product_id", organic_flag("product_name").alias("organic"))


def flag_aisle_categories(
    aisles: DataFrame, category_map: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """One 0/1 column per category for every aisle.

    A flag is 1 when the map has that category for exactly the aisle's name;
    case and blanks count.  Map rows naming no aisle are ignored and repeated
    rows change nothing.  Both tables are fixed-size dimensions.
    """
    matched = aisles.join(category_map.distinct(), "aisle", "left")
    return matched.groupBy("aisle_id").agg(
        *[
            F.coalesce(F.max((F.col("category") == F.lit(c)).cast("int")), F.lit(0)).alias(c)
            for c in categories
        ]
    )


def flag_grocery_departments(
    products: DataFrame, departments: DataFrame, names: Sequence[str]
) -> DataFrame:
    """``product_id, department_id, grocery``: 1 when the department's name is listed."""
    listed = departments.where(F.col("department").isin(list(names))).select(
        "department_id", F.lit(1).alias("grocery")
    )
    return products.join(listed, "department_id", "left").select(
        "product_id", "department_id", F.coalesce(F.col("grocery"), F.lit(0)).alias("grocery")
    )


def product_dimension(
    products: DataFrame,
    aisles: DataFrame,
    category_map: DataFrame,
    lines: DataFrame,
    top_n: int = 7,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Every product with its flags: organic, popular and the category flags.

    Category flags are NULL when the product's aisle is not in ``aisles``.
    """
    counts = line_counts_by_product(lines)
    top = top_products(products, counts, top_n)
    names = popular_names(products, top).withColumn("popular", F.lit(1))
    aisle_flags = flag_aisle_categories(aisles, category_map, categories)
    return (
        products.select("product_id", "product_name", "aisle_id", "department_id")
        .join(names, "product_name", "left")
        .withColumn("popular", F.coalesce(F.col("popular"), F.lit(0)))
        .withColumn("organic", organic_flag("product_name"))
        .join(aisle_flags, "aisle_id", "left")
    )
