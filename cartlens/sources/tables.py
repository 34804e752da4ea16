"""Reading the raw tables with declared schemas.

Every table is read with the schema from :mod:`cartlens.schemas`; nothing is
inferred.  For Parquet the stored column types are checked against the
declared ones first (a footer read), so a column of the wrong type fails the
read instead of being coerced.  CSV is read in fail-fast mode.  The gap
before an order is the only float column of the order table, and NaN there
becomes SQL NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens import schemas


class SchemaMismatch(TypeError):
    """A stored column is missing or has another type than declared."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table called ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _check_stored_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{where}: column {field.name} is missing")
        if by_name[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name} is {by_name[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )


def null_nan(column: str):
    """The column with NaN replaced by NULL."""
    return F.nanvl(F.col(column), F.lit(None).cast("double")).alias(column)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table at ``path`` with a declared schema.

    Double columns have NaN turned into NULL, so that SQL semantics (NULL is
    missing) hold everywhere downstream.
    """
    if fmt == "parquet":
        _check_stored_schema(spark.read.parquet(path).schema, schema, path)
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    cols = [
        null_nan(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


@dataclass
class RawTables:
    """The inputs of the feature job."""

    shop_orders: DataFrame
    order_products_prior: DataFrame
    order_products_train: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame
    aisle_categories: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in schemas.RAW_TABLES]


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Read the seven raw tables of the feature job from ``data_dir``."""
    return RawTables(
        **{
            name: read_table(spark, table_path(data_dir, name, fmt), schema, fmt)
            for name, schema in schemas.RAW_TABLES.items()
        }
    )


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one known table, raw or scoring side, by name."""
    return read_table(spark, table_path(data_dir, name, fmt), schemas.ALL_TABLES[name], fmt)


def load_report(tables: RawTables) -> DataFrame:
    """Rows read per table, and the missing gaps of the order table.

    One row per table: ``table``, ``n_rows`` (every row read, repeats
    included) and ``n_null_gap`` (NULL or NaN gaps; 0 for other tables).
    All counts run as one job over a union of single-row aggregates.
    """
    parts = []
    for name, df in tables.items():
        gap = (
            F.count_if(F.col("days_since_prior_order").isNull())
            if name == "shop_orders"
            else F.lit(0).cast("bigint")
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), gap.alias("n_null_gap")).select(
                F.lit(name).alias("table"), "n_rows", "n_null_gap"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
