"""Uniform shuffle of a table into shards of exact size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import numbered, read_table, small, unused, written

# numpy draws hypergeometric numbers only below this population.
NUMPY_POPULATION = 10**9


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many good items are among ``drawn`` of ``good + bad``, at any population size."""
    if good + bad < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, drawn))
    total = good + bad
    spread = drawn * (good / total) * (bad / total) * (total - drawn) / (total - 1)
    mode, reach = (drawn + 1) * (good + 1) // (total + 2), int(12 * spread**0.5) + 12
    k = np.arange(max(0, drawn - bad, mode - reach), min(good, drawn, mode + reach) + 1, dtype=np.float64)
    step = np.log((good - k) * (drawn - k) + 1e-300) - np.log((k + 1) * (bad - drawn + k + 1))
    log_p = np.concatenate([[0.0], np.cumsum(step[:-1])])
    p = np.exp(log_p - log_p.max())
    return int(rng.choice(k, p=p / p.sum()))


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, as a uniform shuffle would have it.

    Shard sizes differ by one row at most, and every partition's row adds up to its own rows.
    """
    rng = np.random.default_rng(seed)
    room = [sum(rows) // n_shards + (s < sum(rows) % n_shards) for s in range(n_shards)]
    out = np.zeros((len(rows), n_shards), dtype=np.int64)
    for p, left in enumerate(rows):
        others = sum(room)
        for s in range(n_shards):
            others -= room[s]
            out[p, s] = sent = draw_hypergeometric(rng, room[s], others, left) if left else 0
            room[s] -= sent
            left -= sent
    return out


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in its shard) to any table.

    Each input partition is permuted in place by its rows' numbers, the driver draws how many of its rows go to each
    shard (only that matrix of counts reaches it), the rows are exchanged, and every shard is
    permuted again. Shard sizes differ by one row at most. Nulls, repeated rows and an empty table
    need no care, as places depend on row numbers alone; the same files and seed give the same
    places. Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    spark, (place, part, rank, cuts) = rows.sparkSession, unused(rows, "place", "part", "rank", "cuts")
    # By its number, not its content, so that equal rows part as well.
    numbers = rows.withColumn(place, F.monotonically_increasing_id())
    permuted = numbers.sortWithinPartitions(F.xxhash64(F.lit(seed), place)).withColumn(place, F.monotonically_increasing_id())
    permuted = written(permuted, "permuted")
    # monotonically_increasing_id holds the partition above 33 bits and the row's number in it below.
    permuted = permuted.withColumn(part, F.shiftright(place, 33)).withColumn(
        rank, F.col(place).bitwiseAND(F.lit(2**33 - 1))
    )
    counts = permuted.groupBy(part).count().orderBy(part).collect()
    matrix = communication_matrix([r["count"] for r in counts], n_shards, seed)
    plan = [(int(r[part]), [int(x) for x in ends]) for r, ends in zip(counts, matrix.cumsum(axis=1), strict=True)]
    sent = permuted.join(
        small(spark.createDataFrame(plan, f"`{part}` long, `{cuts}` array<long>")), part
    ).withColumn("shard", F.size(F.filter(cuts, lambda end: end <= F.col(rank))))
    again = F.xxhash64(F.lit(seed), F.lit("shard"), F.col(place))
    return numbered(sent, "shard", [again, F.col(place)], "slot").drop(place, part, rank, cuts)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle whole documents into 40 shards, and report each one's place, size and digest from there."""
    shards = shuffle_into_shards(read_table(spark, data_dir, "documents"), 40)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
