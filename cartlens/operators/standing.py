"""Where each row stands among all others, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import run_dir


def _known_value(column: str):
    """The value to 9 decimals, with NaN as missing and one zero."""
    return F.round(F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")), 9) + F.lit(0.0)


def shares_at_most(rows: DataFrame, columns: Sequence[str], key: str = "user_id") -> DataFrame:
    """For each column, the share of rows whose value is at most this row's, among rows with a known value.

    Values are compared to 9 decimals; a missing one has no share. Keys are unique. The rows behind
    each distinct value are counted, and the counts are sorted once for all columns and added up in
    ranges, so neither the rows nor a whole column meet in one task.
    """
    spark = rows.sparkSession
    cells = rows.select(key, F.posexplode(F.array(*map(_known_value, columns))).alias("column", "value"))
    counts = cells.where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    path = run_dir(spark, "value_counts")
    counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    by_range = counts.groupBy("column", "range").agg(F.sum("n").alias("n"))
    column = Window.partitionBy("column")
    earlier = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    by_range = by_range.select(
        "column", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(column).alias("total")
    )
    up_to_here = F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    shares = counts.withColumn("inside", up_to_here).join(by_range, ["column", "range"]).select(
        "column", "value", ((F.col("before") + F.col("inside")) / F.col("total")).alias("share")
    )
    found = cells.join(shares, ["column", "value"], "left").groupBy(key)
    return found.agg(*(F.max(F.when(F.col("column") == i, F.col("share"))).alias(c) for i, c in enumerate(columns)))
