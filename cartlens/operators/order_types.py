"""Order types: profiles of labelled baskets, their descriptions and summaries.

An order-type table has one row per label, so everything past the first
grouped aggregate works on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import NO_DESCRIPTION, PROFILE_MODES, PROFILE_SHARES, WEEKDAYS
from cartlens.functions.expressions import percent_text

PROFILE_COLUMNS = PROFILE_SHARES + PROFILE_MODES

# Named aggregates a profile column can use.
AGGREGATES = {
    "mean": lambda c: F.avg(c),
    "mode": lambda c: F.mode(c, True).cast("int"),
    "median": lambda c: F.median(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "std": lambda c: F.stddev_samp(c),
}

# The standard profile: means of the shares, integer modes of the order columns.
DEFAULT_PROFILE = {**{c: "mean" for c in PROFILE_SHARES}, **{c: "mode" for c in PROFILE_MODES}}


def order_type_profiles(baskets: DataFrame, aggregates: Mapping[str, str] = DEFAULT_PROFILE) -> DataFrame:
    """One row per label with the configured aggregate of each column.

    By default the 11 shares are averaged and weekday, hour, gap and size are
    summarised by their most common value (the smallest on a tie), as int.
    """
    aggs = [AGGREGATES[how](col).alias(col) for col, how in aggregates.items()]
    return baskets.groupBy(F.col("label").cast("int").alias("label")).agg(*aggs)


def cluster_sizes(baskets: DataFrame) -> DataFrame:
    """``label, n``: baskets per label."""
    return baskets.groupBy(F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def cluster_means(baskets: DataFrame) -> DataFrame:
    """Per label: its size and the mean of every numeric basket column."""
    numeric = PROFILE_SHARES + ("order_number",) + PROFILE_MODES
    return baskets.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]
    )


def centroid_zscores(profiles: DataFrame, columns=PROFILE_SHARES) -> DataFrame:
    """Long table ``feature, label, z`` of each share z-scored across order types.

    Mean and population deviation are taken over the order types; a feature
    with no spread gets 0.
    """
    long = profiles.unpivot(["label"], list(columns), "feature", "value")
    by_feature = Window.partitionBy("feature")
    mean = F.avg("value").over(by_feature)
    std = F.stddev_pop("value").over(by_feature)
    varies = F.max("value").over(by_feature) > F.min("value").over(by_feature)
    z = F.when(varies, (F.col("value") - mean) / std).otherwise(F.lit(0.0))
    return long.select("feature", F.col("label").cast("int").alias("label"), z.alias("z"))


def latest_descriptions(descriptions: DataFrame) -> DataFrame:
    """``label, desc``: per label, the text of its row with the highest ``seq``."""
    return descriptions.groupBy("label").agg(F.max_by("desc", "seq").alias("desc"))


class UnknownLabel(ValueError):
    """A description names a label that has no order type."""


def apply_descriptions(order_types: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Order types with ``desc`` replaced from a hand-written ``(label, desc, seq)`` table.

    The latest row per label wins, empty text included; unlisted labels keep
    their text.  If any listed label has no order type nothing is returned
    and :class:`UnknownLabel` is raised, so no partial update can be stored.
    """
    latest = latest_descriptions(descriptions)
    unknown = [r["label"] for r in latest.join(order_types.select("label"), "label", "left_anti").collect()]
    if unknown:
        raise UnknownLabel(f"descriptions name labels without an order type: {sorted(unknown)}")
    return with_descriptions(order_types, latest)


def with_descriptions(order_types: DataFrame, latest: DataFrame) -> DataFrame:
    """Order types with ``desc`` from ``(label, desc)`` where listed; texts of unknown labels are ignored."""
    old = order_types if "desc" in order_types.columns else order_types.withColumn(
        "desc", F.lit(None).cast("string")
    )
    new = latest.select("label", F.col("desc").alias("new_desc"), F.lit(True).alias("listed"))
    return (
        old.join(new, "label", "left")
        .withColumn("desc", F.when(F.col("listed"), F.col("new_desc")).otherwise(F.col("desc")))
        .drop("new_desc", "listed")
    )


def lookup_order_type(rows: DataFrame, order_types: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows with the profile and description of their label; unknown labels give NULLs.

    The order-type table has one row per label.
    """
    types = order_types.withColumnRenamed("label", label_col)
    extra = [c for c in types.columns if c != label_col and c not in rows.columns]
    return rows.join(types, label_col, "left").select(*rows.columns, *extra)


def order_type_summary(order_types: DataFrame) -> DataFrame:
    """Readable order types: one-decimal percentages, usual hour and weekday, caption."""
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    desc = F.col("desc") if "desc" in order_types.columns else F.lit(None).cast("string")
    return order_types.select(
        "label",
        *[percent_text(c).alias(f"{c}_pct") for c in PROFILE_SHARES],
        F.concat(F.col("order_hour_of_day").cast("string"), F.lit(":00")).alias("ordered_at"),
        F.element_at(days, F.col("order_dow") + 1).alias("weekday"),
        F.coalesce(F.nullif(desc, F.lit("")), F.lit(NO_DESCRIPTION)).alias("caption"),
    )


def order_type_forecast(spark, predictions: DataFrame, descriptions: DataFrame, k: int = 6) -> DataFrame:
    """Predicted rows per label 1..k, zero-filled, with descriptions and the total."""
    counts = predictions.groupBy(F.col("prediction").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("label"))
    filled = grid.join(counts, "label", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    # k rows, so the window over all of them is small.
    total = F.sum("n").over(Window.partitionBy())
    return filled.join(latest_descriptions(descriptions), "label", "left").select(
        "label", "n", "desc", total.cast("bigint").alias("total")
    )
