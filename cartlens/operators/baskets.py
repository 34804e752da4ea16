"""Order-grain work: order sizes, per-order flag totals and basket shares.

One table serves both the order and the shopper grain: per order we keep the
line count and, for each line flag, the sum over lines where the flag is known
and the number of such lines.  A basket share is ``sum / known``; a shopper
share (line-weighted) is the ratio of the sums of the same columns.  The line
table is therefore shuffled once, by ``order_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.config import BASKET_METADATA, CLUSTER_COLUMNS, LINE_FLAGS, ORDER_COLUMNS, SIZE_CLASSES
from cartlens.functions.expressions import safe_ratio, size_category


def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order id; repeated order rows are copies, equal in all columns.

    With the text column among the keys this needs no sorting, and rows dealt by ``order_id`` are joined without
    another shuffle.
    """
    return shop_orders.repartition("order_id").dropDuplicates(["order_id", "eval_set"])


def split_history_target(orders: DataFrame) -> DataFrame:
    """``order_id, user_id, role``: history for ``prior``, target for ``train``.

    The match is exact, so other spellings and test orders are left out.
    """
    role = F.when(F.col("eval_set") == "prior", "history").when(F.col("eval_set") == "train", "target")
    return (
        orders.where(F.col("eval_set").isin("prior", "train"))
        .select("order_id", "user_id", role.alias("role"))
    )


def line_counts_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_size"))


def order_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, order_size`` for every distinct order; NULL when it has no lines."""
    return orders.select("order_id").join(line_counts_by_order(lines), "order_id", "left")


def size_categories(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order sizes with their size class."""
    return order_sizes(orders, lines).withColumn("size_cat", size_category("order_size"))


def enrich_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, aisles: DataFrame
) -> DataFrame:
    """Every line with its order, product and aisle; unknown keys give NULLs.

    ``orders`` must hold one row per order id and the dimensions are unique on
    their keys, so no line is multiplied.  The product join is left to the
    planner: a broadcast when the catalogue is small, else a sort-merge join
    whose skewed product partitions adaptive execution splits.
    """
    return (
        lines.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(aisles, "aisle_id", "left")
        .select(
            "order_id",
            "product_id",
            "add_to_cart_order",
            "reordered",
            *ORDER_COLUMNS,
            "product_name",
            "aisle_id",
            "department_id",
            "aisle",
        )
    )


def line_flags(lines: DataFrame, product_flags: DataFrame) -> DataFrame:
    """Each line with its 0/1 flags; a flag is NULL where it is unknown.

    ``reordered`` comes from the line.  Product flags are unknown for a
    product missing from the catalogue, and category flags also for a product
    whose aisle is unknown.
    """
    dims = product_flags.select("product_id", *[c for c in LINE_FLAGS if c != "reordered"])
    return lines.select("order_id", "product_id", "reordered").join(dims, "product_id", "left")


def order_line_totals(lines: DataFrame, product_flags: DataFrame) -> DataFrame:
    """Per order id of the lines: ``order_size`` and, per flag, ``s_<flag>`` and ``k_<flag>``.

    ``s`` is the sum of the known flags and ``k`` the number of lines where it
    is known.  Partial aggregation runs before the shuffle by ``order_id``.
    """
    flagged = line_flags(lines, product_flags)
    aggs = [F.count(F.lit(1)).alias("order_size")]
    for flag in LINE_FLAGS:
        aggs.append(F.sum(F.col(flag).cast("bigint")).alias(f"s_{flag}"))
        aggs.append(F.count(F.col(flag)).alias(f"k_{flag}"))
    return flagged.groupBy("order_id").agg(*aggs)


def order_totals(line_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Line totals with the order's columns; ``in_orders`` marks orders known to ``orders``."""
    known = orders.select("order_id", *ORDER_COLUMNS, F.lit(True).alias("in_orders"))
    return line_totals.join(known, "order_id", "left").withColumn(
        "in_orders", F.coalesce(F.col("in_orders"), F.lit(False))
    )


def basket_features(totals: DataFrame, size_classes=SIZE_CLASSES) -> DataFrame:
    """One basket per order id of the lines: 11 shares, order columns, size and class.

    A share is NULL when no line of the order has that flag known.
    ``order_size`` (all the order's lines) is NULL for an order missing from
    the order table, and so is its size class.
    """
    size = F.when(F.col("in_orders"), F.col("order_size"))
    return totals.select(
        "order_id",
        *[safe_ratio(f"s_{f}", f"k_{f}").alias(f) for f in LINE_FLAGS],
        *ORDER_COLUMNS,
        size.alias("order_size"),
        size_category(size, size_classes).alias("size_cat"),
    )


@dataclass
class CleanBaskets:
    """Complete baskets, and the basket table they were taken from."""

    kept: DataFrame
    source: DataFrame

    def report(self) -> DataFrame:
        """One row: ``n_input``, ``n_kept`` and ``n_removed`` baskets."""
        complete = F.lit(True)
        for c in self.source.columns:
            complete = complete & F.col(c).isNotNull()
        return self.source.agg(
            F.count(F.lit(1)).alias("n_input"), F.count_if(complete).alias("n_kept")
        ).withColumn("n_removed", F.col("n_input") - F.col("n_kept"))


def drop_incomplete(baskets: DataFrame) -> CleanBaskets:
    """Baskets with no NULL or NaN in any column, unchanged; nothing is imputed."""
    return CleanBaskets(kept=baskets.na.drop(how="any"), source=baskets)


def select_features(baskets: DataFrame) -> DataFrame:
    """``order_id`` and the twelve clustering inputs; absent metadata is not an error."""
    present = [c for c in BASKET_METADATA if c in baskets.columns]
    kept = baskets.drop(*present)
    return kept.select("order_id", *CLUSTER_COLUMNS)
