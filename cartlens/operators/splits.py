"""Seeded splits, folds and class weights.

Splits are decided by a seeded 64-bit hash of the key, so they need no
global sort and repeat exactly for the same seed.  The test set holds
exactly ``ceil(fraction x n)`` keys: keys are bucketed by the top bits of
their hash, bucket counts (a fixed number of rows) pick the boundary bucket,
and only that bucket is ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def key_hash(key: str, seed: int, salt: str = "split"):
    """A seeded non-negative 63-bit hash of the key."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))) % F.lit(2**62)


def train_test_split(df: DataFrame, key: str = "user_id", test_size: float = 0.25, seed: int = 903) -> DataFrame:
    """``df`` with ``split`` set to train or test; exactly ``ceil(test_size x n)`` test rows.

    Keys must be unique.
    """
    h = key_hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_b", (F.col("_h") / F.lit(2 ** (62 - BUCKET_BITS))).cast("long"))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("c")).collect()
    n = sum(r["c"] for r in counts)
    n_test = math.ceil(test_size * n)
    cum, boundary, take = 0, None, 0
    for r in sorted(counts, key=lambda r: r["_b"]):
        if cum + r["c"] >= n_test:
            boundary, take = r["_b"], n_test - cum
            break
        cum += r["c"]
    if boundary is None or n_test == 0:
        return hashed.drop("_h", "_b").withColumn("split", F.lit("train"))
    # Only the boundary bucket, about n / 65536 keys, is shuffled and ranked.
    edge = hashed.where(F.col("_b") == F.lit(boundary))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    edge = edge.withColumn("split", F.when(rank <= F.lit(take), "test").otherwise("train"))
    rest = hashed.where(F.col("_b") != F.lit(boundary)).withColumn(
        "split", F.when(F.col("_b") < F.lit(boundary), "test").otherwise("train")
    )
    return rest.unionByName(edge).drop("_h", "_b")


def assign_folds(df: DataFrame, k: int, key: str = "user_id", seed: int = 903, column: str = "fold") -> DataFrame:
    """``df`` with a seeded fold number 0..k-1 per key."""
    return df.withColumn(column, (key_hash(key, seed, "fold") % F.lit(k)).cast("int"))


def class_weights(df: DataFrame, label: str = "label", n_classes: int | None = None) -> DataFrame:
    """``df`` with ``weight = n / (c x n_label)``; ``c`` is the labels present unless given."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_label"))
    # One row per class: a window over all of them is small.
    everything = Window.partitionBy()
    c = F.lit(n_classes) if n_classes else F.count(F.lit(1)).over(everything)
    counts = counts.withColumn("_w", F.sum("_n_label").over(everything) / (c * F.col("_n_label")))
    return df.join(F.broadcast(counts.select(label, "_w")), label, "left").withColumnRenamed("_w", "weight")
