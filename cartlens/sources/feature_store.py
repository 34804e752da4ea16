"""Versioned feature outputs, training splits and saved models.

Every run writes its tables below a new run stamp and only then appends one
row naming that stamp to the folder's run log.  Readers take the newest
logged run, so a rerun replaces what they see, and a run that fails half way
is never visible as complete.  Nothing already written is deleted or
overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG = "_runs"


def new_stamp() -> str:
    """A sortable, unique run stamp."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}-{uuid.uuid4().hex[:8]}"


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each table whole under a new run stamp, then log the run.

    Returns ``table, n_rows`` as written.  ``fmt`` is ``parquet`` or ``csv``.
    """
    stamp = new_stamp()
    counts = []
    for name, df in tables.items():
        path = f"{folder}/{name}/run={stamp}"
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').csv(path)
        else:
            writer.parquet(path)
        counts.append((name, spark.read.format(fmt).option("header", True).load(path).count()))
    log_rows = [(stamp, name, n) for name, n in counts]
    spark.createDataFrame(log_rows, "run string, table string, n_rows bigint").write.mode("append").parquet(
        f"{folder}/{RUN_LOG}"
    )
    return spark.createDataFrame(counts, "table string, n_rows bigint")


def latest_run(spark: SparkSession, folder: str) -> str:
    runs = spark.read.parquet(f"{folder}/{RUN_LOG}").agg(F.max("run").alias("run")).first()
    if runs is None or runs["run"] is None:
        raise FileNotFoundError(f"no complete run in {folder}")
    return runs["run"]


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
               fmt: str = "parquet", run: str | None = None) -> DataFrame:
    """One table of the newest (or the given) run; CSV is read with ``schema``."""
    run = run or latest_run(spark, folder)
    path = f"{folder}/{name}/run={run}"
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        return (reader.schema(schema) if schema else reader.option("inferSchema", True)).csv(path)
    return spark.read.parquet(path)


def write_splits(rows: DataFrame, folder: str, stamp: str | None = None) -> str:
    """Append rows with a ``split`` column below ``run=<stamp>/split=<name>``; empty splits write nothing."""
    stamp = stamp or new_stamp()
    rows.withColumn("run", F.lit(stamp)).write.mode("append").partitionBy("run", "split").parquet(folder)
    return stamp


def read_splits(spark: SparkSession, folder: str, stamp: str) -> DataFrame:
    """The stored splits of one run; the run filter prunes to its partitions."""
    return spark.read.parquet(folder).where(F.col("run") == stamp)


def model_path(folder: str, stamp: str | None = None) -> str:
    """A path for a new model that no earlier run has used."""
    return f"{folder}/models/{stamp or new_stamp()}"
