"""Standardizing features and spotting unscaled input.

The fitted statistics (a mean and a population deviation per column) are
returned to the driver: two numbers per column, whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import is_missing


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and population deviation; a column without spread maps to 0."""

    columns: tuple
    means: tuple
    stds: tuple
    fill_null: float | None = None

    def expressions(self):
        out = []
        for c, mean, std in zip(self.columns, self.means, self.stds):
            x = F.col(c).cast("double")
            if self.fill_null is not None:
                x = F.coalesce(x, F.lit(float(self.fill_null)))
            if std is None or mean is None or std == 0.0:
                z = F.when(x.isNotNull(), F.lit(0.0))
            else:
                z = (x - F.lit(mean)) / F.lit(std)
            out.append(z.alias(c))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with each fitted column replaced by its z-score, other columns kept."""
        exprs = {c: e for c, e in zip(self.columns, self.expressions())}
        return df.select(*[exprs.get(c, F.col(c)) for c in df.columns])

    def table(self, spark: SparkSession) -> DataFrame:
        """The statistics as ``feature, mean, std`` rows, for storage beside a model."""
        rows = list(zip(self.columns, self.means, self.stds))
        return spark.createDataFrame(rows, "feature string, mean double, std double")

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str], fill_null: float | None = None):
        stats = {r["feature"]: (r["mean"], r["std"]) for r in table.collect()}
        return cls(
            tuple(columns),
            tuple(stats[c][0] for c in columns),
            tuple(stats[c][1] for c in columns),
            fill_null,
        )


def spread(x):
    """Population deviation, exactly 0 for equal values, where merged partial sums leave rounding noise."""
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_pop(x))


def _column_statistics(rows: DataFrame) -> list[tuple[float | None, float | None]]:
    """Mean and population deviation of every column of doubles, without its NULLs; exactly 0 for equal values.

    Each task sends five numbers a column. One SQL aggregate over dozens of columns takes several times as long.
    """
    width = len(rows.columns)

    def merged(parts: np.ndarray) -> np.ndarray:
        """Count, mean, summed squares about the mean, least and largest value of all ``parts`` together."""
        n = parts[:, 0]
        total = n.sum(axis=0)
        share = n / np.maximum(total, 1)
        mean = (share * parts[:, 1]).sum(axis=0)
        squares = (parts[:, 2] + n * (parts[:, 1] - mean) ** 2).sum(axis=0)
        return np.array([total, mean, squares, np.fmin.reduce(parts[:, 3]), parts[:, 4].max(axis=0)])

    def of_column(values: pa.Array) -> tuple:
        x = values.drop_null().to_numpy(zero_copy_only=False)
        if not len(x):
            return 0.0, 0.0, 0.0, np.inf, -np.inf
        mean = x.mean()
        return len(x), mean, ((x - mean) ** 2).sum(), np.fmin.reduce(x), x.max()

    def sums(batches):
        found = [np.array([of_column(c) for c in batch.columns]).T for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([merged(np.array(found)).tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(part).reshape(5, width) for part in rows.mapInArrow(sums, "sums binary").toArrow()["sums"].to_pylist()]
    if not parts:
        return [(None, None)] * width
    n, mean, squares, low, high = merged(np.array(parts))
    equal = (low == high) | (np.isnan(low) & np.isnan(high))
    std = np.where(equal, 0.0, np.sqrt(squares / np.maximum(n, 1)))
    return [(float(m), float(s)) if count else (None, None) for count, m, s in zip(n, mean, std, strict=True)]


def fit_standardizer(df: DataFrame, columns: Sequence[str], fill_null: float | None = None) -> Standardizer:
    """Fit means and population deviations of ``columns`` in one pass."""
    cells = [F.col(c).cast("double") for c in columns]
    if fill_null is not None:
        cells = [F.coalesce(x, F.lit(float(fill_null))) for x in cells]
    found = _column_statistics(df.select(*(x.alias(c) for x, c in zip(cells, columns, strict=True))))
    means, stds = zip(*found, strict=True)
    return Standardizer(tuple(columns), means, stds, fill_null)


def standardize(df: DataFrame, columns: Sequence[str], fill_null: float | None = None):
    """Z-scores of ``columns`` over all rows, with the fitted statistics."""
    scaler = fit_standardizer(df, columns, fill_null)
    return scaler.transform(df), scaler


def max_abs_value(columns: Sequence[str]):
    """Largest absolute value across ``columns``; NULL and NaN cells are skipped."""
    cells = [F.when(~is_missing(c), F.abs(F.col(c))) for c in columns]
    return F.greatest(*cells) if len(cells) > 1 else cells[0]


def detect_unscaled(df: DataFrame, columns: Sequence[str], key: str = "upload_id", limit: float = 5.0):
    """Per ``key``: ``max_abs`` of the feature cells and whether it exceeds ``limit``."""
    return df.groupBy(key).agg(F.max(max_abs_value(columns)).alias("max_abs")).withColumn(
        "unscaled", F.coalesce(F.col("max_abs") > F.lit(limit), F.lit(False))
    )
