"""Shopper-grain work: history counts, size statistics, composition and target.

Two grouped aggregates by ``user_id`` build the whole profile: one over the
complete baskets (history counts, size statistics and the target label, each
a conditional aggregate), and one over the per-order line totals (the
line-weighted composition).  Both shuffle order-grain rows, never lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import (
    COMPOSITION_COLUMNS,
    DOW_COLUMNS,
    HOD_COLUMNS,
    SHOPPER_FEATURES,
    SIZE_CLASSES,
    SIZE_STAT_COLUMNS,
    FeatureConfig,
)

HISTORY = "prior"
TARGET = "train"


def basket_aggregates(baskets: DataFrame, size_classes=SIZE_CLASSES) -> DataFrame:
    """Per user of the complete baskets: history counts, size statistics and label.

    History baskets are those whose ``eval_set`` is exactly ``prior``.  When
    the baskets carry a ``label``, the user's label is that of their ``train``
    basket with the lowest ``order_id``.
    """
    hist = F.col("eval_set") == F.lit(HISTORY)
    size = F.when(hist, F.col("order_size"))
    aggs = [
        F.count_if(hist).alias("n_orders"),
        F.count_if(F.col("eval_set") == F.lit(TARGET)).alias("n_targets"),
    ]
    aggs += [F.count_if(hist & (F.col("order_dow") == d)).alias(c) for d, c in enumerate(DOW_COLUMNS)]
    aggs += [
        F.count_if(hist & (F.col("order_hour_of_day") == h)).alias(c) for h, c in enumerate(HOD_COLUMNS)
    ]
    aggs += [
        F.avg(size).alias("order_size_mean"),
        F.stddev_samp(size).alias("order_size_std"),
        F.max(size).alias("order_size_amax"),
        F.min(size).alias("order_size_amin"),
    ]
    aggs += [F.count_if(hist & (F.col("size_cat") == name)).alias(name) for name, _, _ in size_classes]
    if "label" in baskets.columns:
        aggs.append(F.expr(f"min_by(label, order_id) FILTER (WHERE eval_set = '{TARGET}')").alias("label"))
    return baskets.groupBy("user_id").agg(*aggs)


def history_counts(baskets: DataFrame) -> DataFrame:
    """Basket aggregates of users with at least one history basket."""
    return basket_aggregates(baskets).where(F.col("n_orders") > 0)


def shopper_order_counts(baskets: DataFrame) -> DataFrame:
    return history_counts(baskets).select("user_id", "n_orders")


def shopper_dow_counts(baskets: DataFrame) -> DataFrame:
    return history_counts(baskets).select("user_id", *DOW_COLUMNS)


def shopper_hour_counts(baskets: DataFrame) -> DataFrame:
    return history_counts(baskets).select("user_id", *HOD_COLUMNS)


def shopper_size_stats(baskets: DataFrame) -> DataFrame:
    return history_counts(baskets).select("user_id", *SIZE_STAT_COLUMNS)


def shopper_size_counts(baskets: DataFrame) -> DataFrame:
    return history_counts(baskets).select("user_id", *[name for name, _, _ in SIZE_CLASSES])


def next_order_label(baskets: DataFrame) -> DataFrame:
    """``user_id, label`` of each user's lowest-id complete ``train`` basket."""
    targets = baskets.where(F.col("eval_set") == F.lit(TARGET))
    return targets.groupBy("user_id").agg(F.min_by("label", "order_id").cast("int").alias("label"))


def attach_target(baskets: DataFrame) -> DataFrame:
    """``user_id, label`` of users with both a history and a target basket."""
    return (
        basket_aggregates(baskets)
        .where((F.col("n_orders") > 0) & F.col("label").isNotNull())
        .select("user_id", F.col("label").cast("int").alias("label"))
    )


def shopper_composition(totals: DataFrame, history_only: bool = False) -> DataFrame:
    """Line-weighted mean gap and flag shares of all of each user's lines.

    ``totals`` are per-order line totals with order columns.  Each share is
    the ratio of the summed known flags to the number of lines where the flag
    is known; the gap is averaged over lines of orders that have one, so each
    order weighs by its line count.  With ``history_only`` only lines of
    ``prior`` orders count.
    """
    rows = totals.where(F.col("user_id").isNotNull())
    if history_only:
        rows = rows.where(F.col("eval_set") == F.lit(HISTORY))
    gap = F.col("days_since_prior_order")
    aggs = [
        (
            F.sum(gap * F.col("order_size"))
            / F.sum(F.when(gap.isNotNull(), F.col("order_size")))
        ).alias("days_since_prior_order")
    ]
    for flag in COMPOSITION_COLUMNS[1:]:
        aggs.append(
            F.when(
                F.sum(f"k_{flag}") > 0, F.sum(f"s_{flag}").cast("double") / F.sum(f"k_{flag}")
            ).alias(flag)
        )
    return rows.groupBy("user_id").agg(*aggs)


def history_profiles(baskets: DataFrame, totals: DataFrame) -> DataFrame:
    """The 51 shopper features of every user with a history basket, whether or not their next order is known."""
    users = basket_aggregates(baskets).where(F.col("n_orders") > 0)
    return users.join(shopper_composition(totals), "user_id", "left").select("user_id", *SHOPPER_FEATURES)


def shopper_profiles(
    baskets: DataFrame, totals: DataFrame, history_only: bool = False, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """The shopper features in model order, 51 by default, and the label of the next order.

    One row per user with a history basket and a target basket; ``label``
    is included when the baskets carry one.  ``order_size_std`` stays NULL for
    a single history basket.
    """
    users = basket_aggregates(baskets, config.size_classes).where((F.col("n_orders") > 0) & (F.col("n_targets") > 0))
    comp = shopper_composition(totals, history_only)
    label = [F.col("label").cast("int").alias("label")] if "label" in baskets.columns else []
    return users.join(comp, "user_id", "left").select("user_id", *config.shopper_features, *label)


def label_distribution(shoppers: DataFrame) -> DataFrame:
    """``label, n, share`` over the shoppers; the shares sum to 1."""
    counts = shoppers.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per class, so a window over all of them is small.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.col("label").cast("int").alias("label"), "n", (F.col("n") / total).alias("share")
    )
