"""Scoring-side reports that need no fitted model, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.config import SHOPPER_FEATURES
from cartlens.operators import scaling as SC
from cartlens.operators import scoring as SCO
from cartlens.sources.tables import load_table, table_path


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: rows, missing feature cells and whether it can be scored."""
    # Read with the file's own columns, since a declared schema would hide surplus ones.
    return SCO.validate_scoring_input(spark.read.parquet(table_path(data_dir, "shopper_uploads")))


def detect_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: the largest absolute feature value and whether it exceeds 5."""
    return SC.detect_unscaled(load_table(spark, data_dir, "shopper_uploads"), SHOPPER_FEATURES)


def decode_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor scores and diet switches of each what-if shopper."""
    return SCO.decode_scenarios(load_table(spark, data_dir, "scenarios"))
