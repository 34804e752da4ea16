"""Each shopper's next order type, from the sequence of the earlier ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How many orders the steps of all shoppers may count as, against a shopper's own orders.
STRENGTHS = (1, 2, 4, 8, 16, 32, 64, 128, 1024)


def shopper_paths(baskets: DataFrame) -> DataFrame:
    """``user_id`` and ``path``: the types of the history baskets in order, up to a hundred or so for each shopper."""
    history = baskets.where("eval_set = 'prior' AND user_id IS NOT NULL")
    steps = F.array_sort(F.collect_list(F.struct("order_number", "order_id", "label")))
    return history.groupBy("user_id").agg(F.transform(steps, lambda s: s["label"].cast("int")).alias("path"))


def type_shares(paths: DataFrame, types: int) -> list[float]:
    """The share of each type among all baskets of the paths, with one basket added to each."""
    counts = {r["label"]: r["count"] for r in paths.select(F.explode("path").alias("label")).groupBy("label").count().collect()}
    return [(counts.get(t, 0) + 1) / (sum(counts.values()) + types) for t in range(1, types + 1)]


def step_chances(paths: DataFrame, shares: Sequence[float]) -> list[list[float]]:
    """For each type, the chances of the type after it, smoothed by one basket with the overall ``shares``."""
    pairs = F.explode(F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("a"), F.slice("path", 2, F.size("path")).alias("b")))
    steps = paths.where(F.size("path") > 1).select(pairs.alias("step")).groupBy("step.a", "step.b").count().collect()
    counts = {(r["a"], r["b"]): r["count"] for r in steps}
    types = range(1, len(shares) + 1)
    out = []
    for a in types:
        total = sum(counts.get((a, b), 0) for b in types)
        out.append([(counts.get((a, b), 0) + shares[b - 1]) / (total + 1) for b in types])
    return out


def next_type_chances(path: Column, chances: Sequence[Sequence[float]], strength: float) -> list[Column]:
    """Chances of each next type: the steps of all shoppers from the last type, drawn towards the path's own types."""
    table = F.array(*(F.array(*map(F.lit, row)) for row in chances))
    after = F.element_at(table, F.element_at(path, -1))

    def own(label: int) -> Column:
        return F.size(F.filter(path, lambda x: x == label))

    return [(own(i + 1) + strength * after[i]) / (F.size(path) + strength) for i in range(len(chances))]


def loss(label: Column, chances: Sequence[Column]) -> Column:
    """Mean of -ln of the chance that the true type had."""
    return F.avg(-F.log(F.element_at(F.array(*chances), label)))


def best_strength(paths: DataFrame, chances: Sequence[Sequence[float]]) -> float:
    """The strength that best predicts each path's last type from the ones before it."""
    before, last = F.slice("path", 1, F.size("path") - 1), F.element_at("path", -1)
    cut = paths.where(F.size("path") > 1).select(before.alias("path"), last.alias("last"))
    losses = cut.agg(*(loss(F.col("last"), next_type_chances(F.col("path"), chances, s)) for s in STRENGTHS)).first()
    return min(zip(losses, STRENGTHS), key=lambda x: math.inf if x[0] is None else x[0])[1]


def target_types(baskets: DataFrame) -> DataFrame:
    """The type of each shopper's target basket, that of the lowest order id if there are several."""
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("order_id"))
    targets = baskets.where("eval_set = 'train'").withColumn("place", first).where("place = 1")
    return targets.select("user_id", F.col("label").cast("int").alias("label"))
