"""Helpers shared by the corpus operators: scratch tables, size-checked broadcasts, row numbers, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.session import run_dir

# A table of at most this many rows may be broadcast; beyond it a shuffle join is used.
SMALL_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Costly steps then run once, and a lost executor repeats only the steps after the table.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a written table for broadcast if its row count allows it, else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names like the given ones that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def numbered(df: DataFrame, group: str, order: list[Column], name: str, slices: int = 256) -> DataFrame:
    """Add gapless numbers from 0 in each ``group``, in the order of a hash, as column ``name``.

    ``order[0]`` must be a hash. It deals each group into ``slices``, which are numbered apart and
    then shifted by the rows of the slices before them, so no task sorts a whole group.
    """
    piece, before, rows = unused(df, "slice", "before", "rows")
    df = df.withColumn(piece, F.pmod(order[0], F.lit(slices)).cast("int"))
    counts = df.groupBy(group, piece).agg(F.count(F.lit(1)).alias(rows))
    earlier = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(group, piece, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before))
    inside = F.row_number().over(Window.partitionBy(group, piece).orderBy(*order))
    return (
        df.withColumn(name, inside.cast("long") - 1)
        .join(shifts, [group, piece])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(piece, before)
    )


def texts(column: pa.Array | pa.ChunkedArray, step: int = 256) -> Iterator[str]:
    """The strings of an Arrow column, a few at a time; null counts as empty."""
    for at in range(0, len(column), step):
        for text in column.slice(at, step).to_pylist():
            yield text or ""


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        start = pc.index(keys, keys[-1]).as_py()
        if start or (held and held[-1].column(key)[-1] != keys[0]):
            done = [*held, batch.slice(0, start)]
            yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
