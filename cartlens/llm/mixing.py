"""Mixing of document sources to target weights, by whole copies and Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartlens.llm.common import read_table, small, unused, written

# Weights that the sources take in turn, in code point order of their names.
WEIGHTS = (5, 2, 1)
# Size of the mix as a share of all sizes, and copies of a document at most.
SHARE, MOST_COPIES = 1.5, 2
# Documents above this part of their source are sampled first, and the others make up for them.
LARGE_PART = 50
BINS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST_COPIES) -> list[float]:
    """Divide ``share`` of all sizes by weight; what lies above ``most`` times a size goes to the others."""
    out, left, rest = [0.0] * len(sizes), share * sum(sizes), list(range(len(sizes)))
    while rest:
        total = sum(weights[i] for i in rest)
        full = [i for i in rest if left * weights[i] / total > most * sizes[i]]
        for i in full or rest:
            out[i] = float(most * sizes[i]) if full else left * weights[i] / total
        left -= sum(out[i] for i in full)
        rest = [i for i in rest if full and i not in set(full)]
    return out


def pareto_rank(doc_id: Column, size: Column, seed: int) -> Column:
    """A document's random odds divided by its inclusion odds, mapped from (0, inf) to (0, 1).

    Inclusion odds grow slowly with the size, so fuller documents are somewhat likelier to be drawn.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(2.0**53)
    odds = u / (1 - u) / F.log2(size + F.lit(2.0))
    return odds / (1 + odds)


def _nearest_cut(drawn: list[tuple[float, int]], wanted: float) -> tuple[float, int]:
    """The rank below which (rank, size) pairs add up nearest to ``wanted``, and their sum."""
    taken = 0
    for rank, size in sorted(drawn):
        if taken + size / 2 > wanted:
            return rank, taken
        taken += size
    return 1.0, taken


def plan_mix(sized: DataFrame, share: float = SHARE, weights=WEIGHTS, most: int = MOST_COPIES) -> list[tuple]:
    """How each source is sampled. ``sized`` has columns ``source``, ``size`` and ``rank``.

    Returns source, its size, target, the size above which documents count as large, and for large
    and other documents the certain copies and the rank below which one more is taken. One row for
    each source reaches the driver, and fewer than ``LARGE_PART`` large documents of each.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("total")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    totals = [r["total"] for r in found]
    wanted = targets(totals, [float(weights[i % len(weights)]) for i in range(len(found))], share, most)
    spark = sized.sparkSession
    limits = [(i, r["source"], r["total"] // LARGE_PART) for i, r in enumerate(found)]
    limits = small(spark.createDataFrame(limits, "number int, named string, large_above long"))
    sized = sized.join(limits, F.col("source").eqNullSafe(F.col("named")))

    large: dict[int, list[tuple[float, int]]] = {}
    for r in sized.where("size > large_above").select("number", "rank", "size").collect():
        large.setdefault(r["number"], []).append((r["rank"], r["size"]))

    plans, rest = [], []
    for i, (total, target) in enumerate(zip(totals, wanted, strict=True)):
        own = large.get(i, [])
        own_size = sum(size for _, size in own)
        copies = int(target // total) if total else 0
        cut, taken = _nearest_cut(own, (target - copies * total) * own_size / total) if total else (0.0, 0)
        if copies >= most:
            cut, taken = 0.0, 0
        left, others = target - copies * own_size - taken, total - own_size
        left = min(max(left, 0.0), float(most * others))
        certain = int(left // others) if others else 0
        plans.append([copies, cut, certain])
        rest.append((i, left - certain * others))

    # The rank at which the other documents add up to what is left: first the bin, then the row in it.
    others = sized.where("size <= large_above").withColumn("bin", F.floor(F.col("rank") * BINS))
    earlier = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = others.groupBy("number", "bin").agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    bins = bins.join(small(spark.createDataFrame(rest, "number int, left double")), "number")
    crossed = written(bins.where("before <= left AND left < before + bin_size"), "crossed")
    inside = Window.partitionBy("number").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        others.join(small(crossed), ["number", "bin"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .groupBy("number")
        .agg(F.min(F.when(F.col("before") + F.col("size") / 2 > F.col("left"), F.col("rank"))), F.max("bin"))
    )
    cut_of = {number: (bin_ + 1) / BINS if cut is None else cut for number, cut, bin_ in cuts.collect()}
    return [
        (r["source"], r["total"], target, r["total"] // LARGE_PART, *plan, cut_of.get(i, 1.0 if left > 0 else 0.0))
        for i, (r, target, plan, (_, left)) in enumerate(zip(found, wanted, plans, rest, strict=True))
    ]


def mix_sources(documents: DataFrame, seed: int = 29) -> DataFrame:
    """Columns ``size``, ``source_size``, ``target`` and ``copies`` for each document; all others stay.

    ``documents`` has ``doc_id``, ``source`` and ``text``. The size of a document is its number of
    words. Sources weigh ``WEIGHTS`` in turn (null is a source, the last) and share ``SHARE`` of all
    words. Each document gets the certain whole copies of its source; the rest is a fixed-size
    sample by Pareto order. Empty texts have size 0 and may be taken or not. Rows that repeat a
    ``doc_id`` in a source are drawn together. Columns of ``documents`` with the names above are
    replaced. The same rows and seed give the same mix.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    size, rank = n_words(F.col("text")), pareto_rank(F.col("doc_id"), F.col("size"), seed)
    sized = documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    plan = plan_mix(written(sized.withColumn("rank", rank).drop("doc_id"), "sizes"))
    names = unused(documents, "named", "large_above", "large_copies", "large_cut", "other_copies", "other_cut")
    named, large_above, large_copies, large_cut, other_copies, other_cut = names
    kinds = ("string", "long", "long", "double", "long", "double")
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True))
    rows = [(p[0], p[3], p[4], p[5], p[6], p[7], p[1], p[2]) for p in plan]
    plans = small(documents.sparkSession.createDataFrame(rows, f"{schema}, source_size long, target double"))
    drawn = F.when(F.col("size") > F.col(large_above), F.col(large_copies) + (rank < F.col(large_cut)).cast("long"))
    return (
        documents.withColumn("size", size)
        .join(plans, F.col("source").cast("string").eqNullSafe(F.col(named)))
        .withColumn("copies", drawn.otherwise(F.col(other_copies) + (rank < F.col(other_cut)).cast("long")))
        .drop(*names)
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    columns = documents.columns
    renamed = {c: f"_{c}" for c in columns if c in ("size", "source_size", "target", "copies")}
    mixed = mix_sources(documents.withColumnsRenamed(renamed))
    copy, = unused(mixed, "copy")
    repeated = mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*(F.col(renamed.get(c, c)).alias(c) for c in columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
