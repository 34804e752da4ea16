"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length with cosine c are sqrt(2 - 2c) apart, and no further apart in any projection.
They are sorted by the cells of a grid on their leading principal dimensions, with cells as wide as
that distance. The sorted sequence is cut into blocks, and pairs of blocks are joined by halving
them again and again; pairs whose bounding boxes are too far apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, small, whole_groups, written
from cartlens.llm.components import connected_components
from cartlens.llm.simhash import merge

DIMENSIONS = 3
# Vectors of a block (a power of two), and those that are compared in one product.
BLOCK_BITS, LEAF = 12, 128


def _unit_vectors(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are padded with zeros."""
    out = np.zeros((len(column), width))
    for i, vector in enumerate(column.to_numpy(zero_copy_only=False) if len(column) else ()):
        out[i, : len(vector)] = vector
    return out / np.linalg.norm(out, axis=1, keepdims=True) if len(out) else out


def principal_axes(classes: DataFrame, width: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Leading principal directions of the unit vectors, from sums that Spark adds up cell by cell."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack([_unit_vectors(batch.column("vector"), width), np.ones((batch.num_rows, 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    summed = classes.select("vector").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros((width + 1) ** 2)
    for cell, value in summed.collect():
        total[cell] = value
    total = total.reshape(width + 1, -1)
    n = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / n
    return np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :dimensions]


def join_sequences(
    unit: np.ndarray, leading: np.ndarray, copies: np.ndarray, split: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Join rows before ``split`` with those from it on, or all rows with each other if ``split`` is 0.

    Returns for each row how many vectors it links to, and the least row of its component.
    """
    n, reach = len(unit), 2 - 2 * cosine + 1e-9
    links, least = np.zeros(n, dtype=np.int64), np.arange(n)
    work = [(0, split, split, n)] if split else [(0, n, 0, n)]
    while work:
        a, b, c, d = work.pop()
        one, two = leading[a:b], leading[c:d]
        gap = np.maximum(0, np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)))
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) > LEAF:
            left, right = (a + b) // 2, (c + d) // 2
            if (a, b) == (c, d):
                work += [(a, left, a, left), (a, left, left, b), (left, b, left, b)]
            elif b - a >= d - c:
                work += [(a, left, c, d), (left, b, c, d)]
            else:
                work += [(a, b, c, right), (a, b, right, d)]
            continue
        near = unit[a:b] @ unit[c:d].T >= cosine
        if (a, b) == (c, d):
            np.fill_diagonal(near, False)
        else:
            links[c:d] += near.T @ copies[a:b]
        links[a:b] += near @ copies[c:d]
        i, j = np.nonzero(near)
        if len(i):
            least = merge(least, i + a, j + c)
    return links, least


def _near_blocks(sequence: DataFrame, cosine: float) -> DataFrame:
    """Pairs of blocks of a label whose boxes lie within reach: columns ``pair``, ``side``, ``label``, ``block``."""
    reach = 2 - 2 * cosine + 1e-9
    bounds = [f(f"p{k}").alias(f"{f.__name__}{k}") for k in range(DIMENSIONS) for f in (F.min, F.max)]
    boxes = written(sequence.groupBy("label", "block").agg(*bounds), "boxes")

    def slab(x: Column) -> Column:
        return F.floor(x / reach**0.5)

    one = boxes.select(*(F.col(c).alias(f"a_{c}") for c in boxes.columns))
    one = one.withColumn("slab", F.explode(F.sequence(slab(F.col("a_min0")), slab(F.col("a_max0")) + 1)))
    two = boxes.withColumn("slab", slab(F.col("min0")))
    gaps = [F.greatest(F.lit(0.0), F.col(f"a_min{k}") - F.col(f"max{k}"), F.col(f"min{k}") - F.col(f"a_max{k}")) for k in range(DIMENSIONS)]
    in_order = F.struct("a_min0", "a_block") <= F.struct("min0", "block")
    pairs = one.join(two, (one["a_label"] == two["label"]) & (one["slab"] == two["slab"]) & in_order)
    pairs = pairs.where(sum(g * g for g in gaps) <= reach)
    sides = F.when(F.col("a_block") == F.col("block"), F.array("block")).otherwise(F.array("a_block", "block"))
    return pairs.select(
        F.xxhash64("label", "a_block", "block").alias("pair"), "label", F.posexplode(sides).alias("side", "block")
    )


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Columns ``vec_id``, ``n_links`` and ``component_id`` for each row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (numbers) and ``label``. Two vectors link if their
    labels and lengths are equal and their cosine, in double precision, is ``cosine`` or more.
    ``n_links`` counts the other vectors linked directly, and ``component_id`` is the least
    ``vec_id`` reachable. Null labels and ids, and vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing. Equal vectors are joined as one row, and count by number.
    """
    number = F.col("embedding")
    # Single precision is kept until vectors are compared, as it halves what is shuffled.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    keys = [F.xxhash64(F.lit(i), "embedding") for i in range(2)]
    rows = vectors.select("vec_id", F.col("embedding").cast(kind).alias("embedding"), "label").select(
        "vec_id",
        "embedding",
        F.when(
            F.coalesce(sound & F.exists(number, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull(),
            F.xxhash64("label", F.size("embedding")),
        ).alias("valid"),
        F.col("label").isNotNull().alias("labelled"),
        keys[0].alias("key0"),
        keys[1].alias("key1"),
    )
    rows = rows.withColumn("label", F.when(F.col("labelled"), F.col("valid"))).drop("valid", "labelled")
    classes = rows.where("label IS NOT NULL").groupBy("label", "key0", "key1")
    classes = classes.agg(
        F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector")
    )
    classes = written(classes, "vectors")
    width = classes.agg(F.max(F.size("vector"))).first()[0] or DIMENSIONS
    axes = principal_axes(classes, width)
    names = [f"p{k}" for k in range(DIMENSIONS)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading = np.zeros((batch.num_rows, DIMENSIONS))
            leading[:, : axes.shape[1]] = _unit_vectors(batch.column("vector"), width) @ axes
            columns = [batch.column(c) for c in ("label", "node", "copies", "vector")]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, leading.T)], ["label", "node", "copies", "vector", *names])

    projected = classes.select("label", "node", "copies", "vector").mapInArrow(
        project, f"label long, node long, copies long, vector {kind}, " + ", ".join(f"{n} double" for n in names)
    )
    order = ["label", *(F.floor(F.col(n) / (2 - 2 * cosine) ** 0.5) for n in names), "p0", "node"]
    sequence = written(
        projected.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("block", F.shiftright("place", BLOCK_BITS)),
        "sequence",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            pair = table.column("pair").to_numpy()
            starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(pair)], strict=True):
                part = table.slice(start, end - start)
                node, copies, side = (part.column(c).to_numpy() for c in ("node", "copies", "side"))
                leading = np.column_stack([part.column(n).to_numpy() for n in names])
                split = int(np.searchsorted(side, 1)) % len(side)
                links, least = join_sequences(_unit_vectors(part.column("vector"), width), leading, copies, split, cosine)
                found = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[found]), pa.array(links[found]), pa.array(node[least[found]])], ["node", "links", "root"]
                )

    dealt = sequence.join(small(written(_near_blocks(sequence, cosine), "pairs")), ["label", "block"])
    dealt = dealt.select("pair", "side", "place", "node", "copies", "vector", *names)
    found = dealt.repartition("pair").sortWithinPartitions("pair", "side", "place")
    found = written(found.mapInArrow(compare, "node long, links long, root long"), "links")
    roots = connected_components(found.select("node", "root"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.drop("vector").join(totals, "node", "left").join(roots, "node", "left")
    known = known.select(
        "label",
        "key0",
        "key1",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.drop("embedding").join(known, ["label", "key0", "key1"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding; the least id of a group is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
