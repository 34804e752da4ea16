"""The serving table of order types, over JDBC.

The table ``ordertypes`` has an integer primary key ``index``, the fifteen
profile columns (mode columns integer, mean columns double, none NULL) and a
``desc`` of at most 240 characters.  Loading overwrites earlier rows by
default; appending is a choice, and then an existing key fails the load
because of the primary key.  Connection properties are passed through and
never logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import PROFILE_MODES, PROFILE_SHARES

log = logging.getLogger(__name__)

TABLE = "ordertypes"

COLUMN_TYPES = ", ".join(
    ['"index" INTEGER NOT NULL', "label INTEGER NOT NULL"]
    + [f"{c} DOUBLE PRECISION NOT NULL" for c in PROFILE_SHARES]
    + [f"{c} INTEGER NOT NULL" for c in PROFILE_MODES]
    + ['"desc" VARCHAR(240)']
)


def serving_rows(order_types: DataFrame) -> DataFrame:
    """Profiles in serving layout: ``index`` (the label), label, 15 profile columns, ``desc``."""
    desc = F.col("desc") if "desc" in order_types.columns else F.lit(None).cast("string")
    return order_types.select(
        F.col("label").cast("int").alias("index"),
        F.col("label").cast("int").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in PROFILE_SHARES],
        *[F.col(c).cast("int").alias(c) for c in PROFILE_MODES],
        F.when(F.char_length(desc) > 240, F.raise_error(F.lit("a description exceeds 240 characters")))
        .otherwise(desc)
        .alias("desc"),
    )


def write_order_types(order_types: DataFrame, url: str, properties: dict, append: bool = False) -> None:
    """Create ``ordertypes`` with declared column types if absent and load the profiles.

    Overwrite mode truncates instead of dropping, so the declared types and
    the primary key survive a reload.
    """
    log.info("loading %s over JDBC (%s mode)", TABLE, "append" if append else "overwrite")
    (
        serving_rows(order_types)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", TABLE)
        .option("createTableColumnTypes", COLUMN_TYPES)
        .option("truncate", "true")
        .options(**properties)
        .mode("append" if append else "overwrite")
        .save()
    )


def read_order_types(spark: SparkSession, url: str, properties: dict, label: int | None = None) -> DataFrame:
    """All order types, or only the one with ``label`` (the filter reaches the database)."""
    df = spark.read.format("jdbc").option("url", url).option("dbtable", TABLE).options(**properties).load()
    if label is not None:
        df = df.where(F.col("label") == F.lit(label))
    return df.select("label", *PROFILE_SHARES, *PROFILE_MODES, "desc")
