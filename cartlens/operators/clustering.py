"""Clustering baskets into order types, and scoring a clustering.

Points are the twelve basket inputs, standardized with population
deviations.  k-means takes Lloyd's steps over all points, but moves only
those that may still change their cluster; the mixture is :mod:`mixture`.  The
Calinski-Harabasz score is a per-label aggregate.  The exact silhouette
compares every point with every other: the points are cut into hash blocks
of bounded size, each pair of blocks meets in one task, and each task returns per-point distance sums by label, never the
pairs themselves.  Several clusterings of the same points share the distances.
The sampled silhouette compares a seeded sample of query points with all points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cartlens.config import CLUSTER_COLUMNS
from cartlens.operators import mixture as MX
from cartlens.operators.baskets import select_features
from cartlens.operators.linear_models import summed
from cartlens.operators.scaling import Standardizer, fit_standardizer

log = logging.getLogger(__name__)

# Rows on which k-means prepares its starts, and the number of starts.
START_ROWS, STARTS = 10_000, 10
# Points of a block when all points are compared, at most, and the least number of blocks of a larger table.
PAIR_ROWS, LEAST_BLOCKS = 131_072, 8
# Rows and columns of the distances that a task works on at once.
TILE = 512
# Points between clusters that k-means follows apart from the others, at most.
BORDER_ROWS = 100_000
# How much farther the second nearest centre may be, in steps of a quarter more.
MARGINS = 1.25 ** np.arange(-120, 60)


def cluster_points(
    clean_baskets: DataFrame, scale: bool = True, columns: Sequence[str] = CLUSTER_COLUMNS, persist: bool = True
):
    """``order_id`` and the twelve inputs as doubles, z-scored when ``scale``.

    The unscaled points are persisted here, since fitting the scaler and
    every clustering pass read them; z-scoring is then a cheap projection
    over the cached rows, so the basket pipeline runs once and only one copy
    is cached. Without ``persist``, the caller keeps what the baskets come from.
    """
    pts = select_features(clean_baskets).select("order_id", *[F.col(c).cast("double").alias(c) for c in columns])
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK) if persist else pts
    scaler: Standardizer | None = None
    if scale:
        scaler = fit_standardizer(pts, columns)
        pts = scaler.transform(pts)
    return pts, scaler


@dataclass
class KMeansResult:
    labels: DataFrame
    centers: list
    cost: float
    k: int
    dispersion: float = float("nan")


def kmeans_fit(
    points: DataFrame,
    columns: Sequence[str] = CLUSTER_COLUMNS,
    k: int = 8,
    seed: int = 903,
    max_iter: int = 300,
    tol: float = 0.0,
    id_col: str = "order_id",
) -> KMeansResult:
    """Lloyd's k-means from the start that fits all points best; labels 1..k are cluster indices plus one.

    With ``tol = 0`` steps run until no centre moves, so each label is that
    of the nearest final centre, which is its cluster's mean. The start
    depends on keys and values only, not on how the rows are partitioned.
    """
    blocks = MX.pack(points, columns).persist(StorageLevel.MEMORY_AND_DISK)
    centers = kmeans_centers(points, columns, k, seed, max_iter, tol, id_col, blocks)
    cost, *moments = MX.nearest_moments(blocks, columns, [centers])[0] if len(centers) else (0.0,)
    blocks.unpersist()
    labels = with_nearest(points.select(id_col, *columns), columns, {"label": centers}).select(id_col, "label")
    return KMeansResult(labels, centers.tolist(), cost, k, MX.dispersion_score(*moments) if moments else 1.0)


def kmeans_centers(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 903, max_iter: int = 300, tol: float = 0.0,
    id_col: str = "order_id", blocks: DataFrame | None = None,
) -> np.ndarray:
    """The centres of ``kmeans_fit``. ``blocks`` are the packed points, kept by the caller."""
    blocks = MX.pack(points, columns) if blocks is None else blocks
    start = starting_centers(points.select(id_col, *columns), columns, k, seed, id_col, blocks)
    if not start:
        return np.zeros((0, len(columns)))
    return settled_centers(blocks, np.array(start), max_iter, tol)


def kmeans_sizes(
    points: DataFrame, columns: Sequence[str], ks: Sequence[int], seed: int = 903, id_col: str = "order_id"
) -> list[np.ndarray]:
    """The centres of ``kmeans_fit`` for each number of clusters, from points packed once."""
    blocks = MX.pack(points, columns).persist(StorageLevel.MEMORY_AND_DISK)
    found = [kmeans_centers(points, columns, k, seed, id_col=id_col, blocks=blocks) for k in ks]
    blocks.unpersist()
    return found


def with_nearest(
    points: DataFrame, columns: Sequence[str], centers: dict[str, np.ndarray], keep: Sequence[str] | None = None
) -> DataFrame:
    """The points with a column for each set of centres: the nearest one, numbered from 1, the lower one of equals.

    ``keep`` names the columns to return beside them, by default all.
    """
    keep = list(points.columns if keep is None else keep)

    def label(batches):
        for batch in batches:
            x = [batch[c].to_numpy(zero_copy_only=False) for c in columns]
            out = [batch[c] for c in keep]
            for found in centers.values():
                distance = [sum((v - m) ** 2 for v, m in zip(x, center, strict=True)) for center in found]
                own = np.argmin(distance, axis=0) + 1 if batch.num_rows else np.zeros(0)
                out.append(pa.array(own.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(out, [*keep, *centers])

    schema = StructType([*(points.schema[c] for c in keep), *(StructField(name, IntegerType()) for name in centers)])
    return points.mapInArrow(label, schema)


def starting_centers(
    rows: DataFrame, columns: Sequence[str], k: int, seed: int, id_col: str, blocks: DataFrame | None = None
) -> list:
    """The cheapest over all ``rows`` of ``STARTS`` sets of centres.

    Each set comes from k-means++ and Lloyd's steps on ``START_ROWS`` rows at most, chosen by a hash of
    the key. One pass over all rows then compares the sets.
    """
    sample = np.array(_lowest_hashes(rows, columns, seed, id_col), dtype=np.float64).reshape(-1, len(columns))
    x, weight = np.unique(sample, axis=0, return_counts=True)
    rng = np.random.default_rng(seed)
    if not len(x):
        return []
    found = []
    for _ in range(STARTS):
        centers = x[rng.choice(len(x), 1, p=weight / weight.sum())]
        near = ((x - centers[0]) ** 2).sum(axis=1)
        while len(centers) < min(k, len(x)):
            centers = np.vstack([centers, x[rng.choice(len(x), p=weight * near / (weight @ near))]])
            near = np.minimum(near, ((x - centers[-1]) ** 2).sum(axis=1))
        for _ in range(50):
            distance = (x**2).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers**2).sum(axis=1)
            own = distance.argmin(axis=1)
            total = np.bincount(own, weight, len(centers))
            moved = np.column_stack([np.bincount(own, weight * c, len(centers)) for c in x.T]) / np.maximum(total, 1)[:, None]
            moved = np.where(total[:, None] > 0, moved, centers)
            if np.allclose(moved, centers, atol=1e-9):
                break
            centers = moved
        found.append(centers)
    # Costs that differ only by the order of summation count as equal, so the first of equal sets stays.
    costs = np.array([cost for cost, *_ in MX.nearest_moments(rows if blocks is None else blocks, columns, found)])
    return list(found[int(np.argmax(costs <= costs.min() * (1 + 1e-9)))])


def _lowest_hashes(rows: DataFrame, columns: Sequence[str], seed: int, id_col: str) -> list:
    """The ``START_ROWS`` rows whose keys have the lowest hashes.

    Every task sends its own lowest rows, so most others are left out by their hash before.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(id_col))
    share = 1.2 * START_ROWS / max(rows.count(), 1)
    for part in (rows.where(hashed < int(share * 2**64) - 2**63), rows) if share < 1 else (rows,):
        found = part.orderBy(hashed, id_col).limit(START_ROWS).select(*columns).collect()
        if len(found) == START_ROWS:
            break
    return found


def _nearest_margin(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and how much farther the second nearest is."""
    distance = np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers**2).sum(axis=1), 0.0))
    if len(centers) == 1:
        return np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    two = np.partition(distance, 1, axis=1)
    return distance.argmin(axis=1), two[:, 1] - two[:, 0]


def _cluster_sums(x: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Rows of each cluster, then the sum of each column."""
    return np.column_stack([np.bincount(own, minlength=k), *(np.bincount(own, c, k) for c in x.T)])


def settled_centers(blocks: DataFrame, centers: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """The centres after Lloyd's steps over all packed points, until none moves farther than ``tol``.

    As long as no centre is farther than some reach from where it was, a row can only change its
    cluster if its second nearest centre was less than twice that reach farther than the nearest.
    Once few rows are so close to a border, further steps need only those and the sums of the others.
    """
    k, d = centers.shape
    tasks, steps = blocks.rdd.getNumPartitions(), 0

    def moved(sums, old):
        return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), old)

    def travel(a, b):
        return float(np.sqrt(((a - b) ** 2).sum(axis=1)).max())

    while steps < max_iter:
        base = centers

        def sums(x, base=base):
            own, margin = _nearest_margin(x, base)
            near = np.bincount(np.searchsorted(MARGINS, margin), minlength=len(MARGINS) + 1)
            yield np.concatenate([_cluster_sums(x, own, k).ravel(), near])

        found = summed(blocks, 1, sums, tasks, lambda batch: MX.read_points(batch, d))[0]
        total, near = found[: k * (d + 1)].reshape(k, d + 1), found[k * (d + 1) :].cumsum()
        centers, steps = moved(total, base), steps + 1
        step = travel(centers, base)
        if step <= tol:
            break
        fitting = np.flatnonzero(near[:-1] <= BORDER_ROWS)
        # Steps shrink by and by, so that the centres hardly go farther than some dozens of the last one.
        reach = min(MARGINS[fitting[-1]] / 2, 50 * step) if len(fitting) else 0.0
        if reach < 2 * step:
            continue

        def border(batches, base=base, reach=reach):
            for batch in batches:
                x = MX.read_points(batch, d)
                near = x[_nearest_margin(x, base)[1] <= 2 * reach]
                yield pa.RecordBatch.from_arrays([pa.array([near.tobytes()], pa.binary())], ["block"])

        x = MX.read_points(blocks.mapInArrow(border, "block binary").toArrow(), d)
        others = total - _cluster_sums(x, _nearest_margin(x, base)[0], k)
        # The reach is kept a little shorter than what the rows allow, for rounding.
        while steps < max_iter and travel(centers, base) < reach * (1 - 1e-3):
            last, steps = centers, steps + 1
            centers = moved(others + _cluster_sums(x, _nearest_margin(x, last)[0], k), last)
            if travel(centers, last) <= tol:
                return centers
    return centers


def calinski_harabasz(points: DataFrame, columns: Sequence[str] = CLUSTER_COLUMNS, label: str = "label") -> DataFrame:
    """One row ``k, n, score`` with score ``(B / (k - 1)) / (W / (n - k))``.

    Per-label counts, means and population variances give both dispersions
    without a second pass over the points.
    """
    per = points.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m_{c}") for c in columns],
        *[F.var_pop(c).alias(f"_v_{c}") for c in columns],
    )
    overall = points.agg(*[F.avg(c).alias(c) for c in columns]).first()
    within = sum((F.col(f"_v_{c}") * F.col("_n") for c in columns), F.lit(0.0))
    between = sum(
        (F.pow(F.col(f"_m_{c}") - F.lit(float(overall[c] or 0.0)), 2) * F.col("_n") for c in columns), F.lit(0.0)
    )
    agg = per.agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("_n").cast("bigint").alias("n"),
        F.sum(within).alias("_w"),
        F.sum(between).alias("_b"),
    )
    score = F.when(
        (F.col("k") > 1) & (F.col("_w") > 0),
        (F.col("_b") / (F.col("k") - 1)) / (F.col("_w") / (F.col("n") - F.col("k"))),
    ).otherwise(F.lit(1.0))
    return agg.select("k", "n", score.alias("score"))


def _distance_sums(labels: Sequence[int], columns: Sequence[str], id_col: str, label_col: str):
    """Co-group kernel: per query point, summed Euclidean distance to the block's points of each label."""
    index = {lab: j for j, lab in enumerate(labels)}
    cols = list(columns)
    chunk = 1024

    def kernel(query: pd.DataFrame, ref: pd.DataFrame) -> pd.DataFrame:
        k = len(labels)
        if len(query) == 0 or len(ref) == 0:
            return pd.DataFrame({id_col: pd.Series([], dtype="int64"), label_col: pd.Series([], dtype="int32"),
                                 **{f"d_{j}": pd.Series([], dtype="float64") for j in range(k)}})
        q = query[cols].to_numpy(dtype=np.float64)
        r = ref[cols].to_numpy(dtype=np.float64)
        onehot = np.zeros((len(r), k))
        onehot[np.arange(len(r)), ref[label_col].map(index).to_numpy(dtype=np.int64)] = 1.0
        r2 = (r * r).sum(axis=1)
        sums = np.empty((len(q), k))
        for start in range(0, len(q), chunk):
            qc = q[start : start + chunk]
            d2 = (qc * qc).sum(axis=1)[:, None] + r2[None, :] - 2.0 * (qc @ r.T)
            # Near-coincident pairs lose precision in the expansion; redo them exactly.
            close = d2 < 1e-6
            if close.any():
                i, j = np.nonzero(close)
                d2[i, j] = ((qc[i] - r[j]) ** 2).sum(axis=1)
            sums[start : start + chunk] = np.sqrt(np.maximum(d2, 0.0)) @ onehot
        out = pd.DataFrame({id_col: query[id_col].to_numpy(dtype=np.int64),
                            label_col: query[label_col].to_numpy(dtype=np.int32)})
        for j in range(k):
            out[f"d_{j}"] = sums[:, j]
        return out

    return kernel


def _pair_sums(x: np.ndarray, y: np.ndarray, own: np.ndarray, other: np.ndarray, member: np.ndarray, same: bool):
    """For each row of ``x``, its summed distance to the rows of ``y`` with each label, and the reverse.

    ``own`` and ``other`` are the rows' cells in ascending order, and ``member`` tells the labels of each cell.
    With ``same``, both sides are one block, and the second result adds to the first.
    """
    x2, y2 = (x**2).sum(axis=1), (y**2).sum(axis=1)
    # Equal rows get a squared distance of about 0 by rounding; taking a little off makes it 0.
    little = 4e-15 * (x2.max() + y2.max())
    left = np.column_stack([x, x2 - little, np.ones(len(x))])
    right = np.column_stack([-2 * y, np.ones(len(y)), y2]).T.copy()
    ours, theirs = np.zeros((len(x), member.shape[1])), np.zeros((len(y), member.shape[1]))

    def runs(cells):
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        return starts, member[cells[starts]]

    tiles = [(at, *runs(other[at : at + TILE])) for at in range(0, len(y), TILE)]
    for i in range(0, len(x), TILE):
        rows, (row_starts, row_member) = slice(i, i + TILE), runs(own[i : i + TILE])
        place = np.arange(len(x[rows]))
        inside = (np.searchsorted(row_starts, place, "right") - 1 == np.arange(len(row_starts))[:, None]).astype(float)
        for j, starts, labels in tiles[i // TILE if same else 0 :]:
            distance = left[rows] @ right[:, j : j + TILE]
            np.sqrt(np.maximum(distance, 0.0, out=distance), out=distance)
            ours[rows] += np.add.reduceat(distance, starts, axis=1) @ labels
            if not same or j > i:
                theirs[j : j + TILE] += (inside @ distance).T @ row_member
    return ours, theirs


def silhouettes(
    points: DataFrame,
    columns: Sequence[str],
    labels: Sequence[str],
    id_col: str = "order_id",
    block_size: int = PAIR_ROWS,
    seed: int = 903,
) -> DataFrame:
    """``id_col`` and, for each column of ``labels``, the point's silhouette in that clustering, as ``s_<label>``.

    Every distance is computed once, for both of its points and all clusterings.
    """
    cells = {tuple(r)[:-1]: r["n"] for r in points.groupBy(*labels).agg(F.count(F.lit(1)).alias("n")).collect()}
    order, count = sorted(cells), np.array([cells[c] for c in sorted(cells)], float)
    names = [sorted({c[i] for c in order}) for i in range(len(labels))]
    member = np.array([[float(c[i] == name) for i, found in enumerate(names) for name in found] for c in order])
    d, n, sizes = len(columns), int(count.sum()), count @ member if order else np.zeros(0)
    blocks = max(math.ceil(n / block_size), min(LEAST_BLOCKS, math.ceil(n / 4096)), 1)
    number = {cell: i for i, cell in enumerate(order)}

    def pack(table):
        ids = table[id_col].to_numpy()
        cell = np.array([number[c] for c in zip(*(table[name].to_pylist() for name in labels), strict=True)])
        at = np.lexsort((ids, cell))
        x = np.column_stack([table[c].to_numpy() for c in columns])[at]
        parts = [ids[at].astype(np.int64), cell[at].astype(np.int64), x.astype(float)]
        return pa.table({"block": table["block"][:1], **{c: pa.array([p.tobytes()], pa.binary()) for c, p in zip("icx", parts, strict=True)}})

    def compare(table):
        sides = sorted(table.to_pylist(), key=lambda row: row["block"])
        x = [np.frombuffer(row["x"]).reshape(-1, d) for row in sides]
        cell = [np.frombuffer(row["c"], np.int64) for row in sides]
        same = len(sides) == 1
        sums = _pair_sums(x[0], x[-1], cell[0], cell[-1], member, same)
        sums = [sums[0] + sums[1]] if same else sums
        # A block's ids and cells go with its own distances only.
        return pa.table({
            "block": pa.array([row["block"] for row in sides], pa.int32()),
            "i": pa.array([row["i"] if same else None for row in sides], pa.binary()),
            "c": pa.array([row["c"] if same else None for row in sides], pa.binary()),
            "sums": pa.array([s.tobytes() for s in sums], pa.binary()),
        })

    def finish(table):
        total = sum(np.frombuffer(part.as_py()) for part in table["sums"])
        ids, cell = (np.frombuffer(next(filter(None, table[c].to_pylist())), np.int64) for c in "ic")
        total, out, at = total.reshape(len(ids), -1), [pa.array(ids)], 0
        for found in names:
            own, size = member[cell, at : at + len(found)] > 0, sizes[at : at + len(found)]
            distance = total[:, at : at + len(found)]
            alone = size[own.argmax(axis=1)] <= 1
            a = distance[own] / np.maximum(size[own.argmax(axis=1)] - 1, 1)
            b = np.where(own, np.inf, distance / size).min(axis=1)
            top = np.maximum(a, b)
            defined = ~alone & np.isfinite(b) & (top > 0)
            out.append(pa.array(np.where(defined, (np.where(defined, b, 0) - a) / np.where(defined, top, 1), 0.0)))
            at += len(found)
        return pa.table(out, [id_col, *(f"s_{name}" for name in labels)])

    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks)).cast("int")
    packed = points.select(F.col(id_col).cast("long").alias(id_col), *labels, *columns, block.alias("block"))
    packed = packed.groupBy("block").applyInArrow(pack, "block int, i binary, c binary, x binary")
    # The pairs of blocks are numbered, each once, and every block goes to the pairs that it is in.
    pair = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda o: F.least(F.col("block"), o) * F.lit(blocks) + F.greatest(F.col("block"), o),
    )
    met = packed.withColumn("pair", F.explode(pair)).repartitionByRange(blocks * (blocks + 1) // 2, "pair")
    sums = met.groupBy("pair").applyInArrow(compare, "block int, i binary, c binary, sums binary")
    schema = ", ".join([f"{id_col} long", *(f"s_{name} double" for name in labels)])
    return sums.groupBy("block").applyInArrow(finish, schema)


def silhouette_values(
    points: DataFrame,
    columns: Sequence[str] = CLUSTER_COLUMNS,
    label: str = "label",
    id_col: str = "order_id",
    query: DataFrame | None = None,
    block_size: int | None = None,
    seed: int = 903,
) -> DataFrame:
    """``id_col, label, s``: the silhouette of each query point (all points by default).

    ``a`` is the mean distance to the other points of its cluster, ``b`` the
    smallest mean distance to another cluster; ``s = 0`` alone in a cluster.
    """
    if query is None:
        found = silhouettes(points, columns, [label], id_col, block_size or PAIR_ROWS, seed)
        return found.join(points.select(id_col, label), id_col).select(id_col, label, F.col(f"s_{label}").alias("s"))
    block_size = block_size or 4096
    sizes = {r[label]: r["n"] for r in points.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    labels = sorted(sizes)
    n = sum(sizes.values())
    nq = query.count()
    b_ref = max(1, math.ceil(n / block_size))
    b_q = max(1, math.ceil(nq / block_size))
    keep = [id_col, label, *columns]
    # Both block keys are ints on both sides, so the two sides hash alike.
    # Fresh aliases keep the two sides of this self co-group apart.
    cols = [F.col(c).alias(c) for c in keep]
    qside = query.select(*cols).select(
        *keep,
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(b_q)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(b_ref - 1))).alias("rb"),
    )
    rside = points.select(*[F.col(c).alias(c) for c in keep]).select(
        *keep,
        F.explode(F.sequence(F.lit(0), F.lit(b_q - 1))).alias("qb"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(b_ref)).cast("int").alias("rb"),
    )
    k = len(labels)
    schema = f"{id_col} long, {label} int, " + ", ".join(f"d_{j} double" for j in range(k))
    partial = (
        qside.groupBy("qb", "rb")
        .cogroup(rside.groupBy("qb", "rb"))
        .applyInPandas(_distance_sums(labels, columns, id_col, label), schema)
    )
    sums = partial.groupBy(id_col, label).agg(*[F.sum(f"d_{j}").alias(f"d_{j}") for j in range(k)])
    own_n = F.lit(None).cast("double")
    own_d = F.lit(None).cast("double")
    for j, lab in enumerate(labels):
        own_n = F.when(F.col(label) == F.lit(lab), F.lit(float(sizes[lab]))).otherwise(own_n)
        own_d = F.when(F.col(label) == F.lit(lab), F.col(f"d_{j}")).otherwise(own_d)
    a = own_d / (own_n - F.lit(1.0))
    others = [F.when(F.col(label) != F.lit(lab), F.col(f"d_{j}") / F.lit(float(sizes[lab]))) for j, lab in enumerate(labels)]
    b = F.least(*others) if len(others) > 1 else others[0]
    s = F.when((own_n <= 1) | b.isNull(), F.lit(0.0)).otherwise(
        F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0))
    )
    return sums.select(id_col, label, s.alias("s"))


def silhouette(points: DataFrame, columns: Sequence[str] = CLUSTER_COLUMNS, label: str = "label", **kw) -> DataFrame:
    """One row ``n, score``: the mean silhouette over all points."""
    values = silhouettes(points, columns, [label], **kw)
    return values.agg(F.count(F.lit(1)).alias("n"), F.avg(f"s_{label}").alias("score"))


def silhouette_sampled(
    points: DataFrame,
    columns: Sequence[str] = CLUSTER_COLUMNS,
    label: str = "label",
    id_col: str = "order_id",
    error: float = 0.01,
    seed: int = 903,
    pilot: int = 2000,
    z: float = 4.0,
) -> DataFrame:
    """One row ``n, score``: the mean silhouette of a seeded sample of points.

    Each sampled point's ``s`` is exact, computed against all points, so the
    only error is sampling error.  A pilot sample estimates the spread of
    ``s``; the sample then grows until ``z`` standard errors fit well inside
    ``error`` (at most all points, which gives the exact score).
    """
    n = points.count()
    h = F.abs(F.xxhash64(F.lit(seed), F.lit("sample"), F.col(id_col))) % F.lit(1_000_000_007)
    ranked = points.withColumn("_u", h / F.lit(1_000_000_007.0))

    def sample(m):
        return ranked.where(F.col("_u") < F.lit(min(1.0, m / max(n, 1)))).drop("_u")

    first = silhouette_values(points, columns, label, id_col, query=sample(pilot), seed=seed)
    stats = first.agg(F.count(F.lit(1)).alias("m"), F.stddev_samp("s").alias("sd")).first()
    sd = stats["sd"] or 1.0
    needed = math.ceil((z * sd / (0.8 * error)) ** 2)
    if needed <= stats["m"]:
        values = first
    else:
        values = silhouette_values(points, columns, label, id_col, query=sample(needed * 1.1), seed=seed)
    return values.agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("score"))


def gmm_bic_table(points: DataFrame, columns: Sequence[str], label: str, reg_covar: float = 1e-6) -> DataFrame:
    """BIC of the label-defined mixture for each covariance type: one row per type."""
    labels = sorted(r[label] for r in points.select(label).distinct().collect())
    index = {lab: j for j, lab in enumerate(labels)}
    mapping = F.create_map(*[x for lab, j in index.items() for x in (F.lit(lab), F.lit(j))])
    indexed = points.withColumn("_j", mapping[F.col(label)])
    rows = []
    for cov in MX.COVARIANCE_TYPES:
        mix = MX.mixture_from_labels(indexed, columns, "_j", len(labels), cov, reg_covar)
        name = "diagonal" if cov == "diag" else cov
        rows.append((name, int(mix.k), int(mix.n), float(mix.log_likelihood), float(mix.bic())))
    return points.sparkSession.createDataFrame(
        rows, "covariance_type string, k int, n bigint, log_likelihood double, bic double"
    )
