"""Scoring: input checks, what-if scenarios, linear prediction and batch scoring.

A linear model predicts with one projection of built-in expressions (a score
per class, then the arg-max), so scoring stays inside generated code and
never calls Python per row.  Per-upload statistics come from one grouped
aggregate that also validates the upload.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.config import DIET_SHIFTS, FACTOR_NAMES, SHOPPER_FEATURES
from cartlens.functions.expressions import argmax_label, is_missing
from cartlens.operators.scaling import max_abs_value, spread

log = logging.getLogger(__name__)

SET_ASIDE = ("upload_id", "user_id", "label")


@dataclass(frozen=True)
class LinearScorer:
    """A linear multi-class model: one weight vector and intercept per label.

    The prediction is the label of the highest score, ties to the earliest
    label listed.
    """

    features: tuple
    labels: tuple
    weights: tuple
    intercepts: tuple

    def score_columns(self):
        out = []
        for w, b in zip(self.weights, self.intercepts):
            terms = [F.col(f).cast("double") * F.lit(float(v)) for f, v in zip(self.features, w) if v != 0.0]
            total = F.lit(float(b))
            for t in terms:
                total = total + t
            out.append(total)
        return out

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        # Scores become columns first, so the arg-max refers to them instead of
        # repeating each 51-term sum.
        names = [f"_score_{label}" for label in self.labels]
        scored = df.withColumns(dict(zip(names, self.score_columns())))
        return scored.withColumn(output, argmax_label([F.col(n) for n in names], self.labels)).drop(*names)


def feature_set_complete(df: DataFrame, features: Sequence[str] = SHOPPER_FEATURES) -> bool:
    """True when the columns, less id, user and label, are exactly the features."""
    present = [c for c in df.columns if c not in SET_ASIDE]
    return sorted(present) == sorted(features)


def upload_statistics(uploads: DataFrame, features: Sequence[str] = SHOPPER_FEATURES) -> DataFrame:
    """Per upload: rows, missing cells, largest absolute value, and per-feature mean and deviation.

    One grouped aggregate; it is what validation, the unscaled check and the
    per-upload rescaling all read.
    """
    missing = sum((is_missing(c).cast("bigint") for c in features), F.lit(0).cast("bigint"))
    rows = uploads.select(
        "upload_id",
        *features,
        missing.alias("_missing"),
        max_abs_value(features).alias("_max_abs"),
    )
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_missing").alias("n_missing_cells"),
        F.max("_max_abs").alias("max_abs"),
    ]
    for c in features:
        aggs += [F.avg(c).alias(f"mean_{c}"), spread(F.col(c)).alias(f"std_{c}")]
    return rows.groupBy("upload_id").agg(*aggs)


def validate_scoring_input(uploads: DataFrame, features: Sequence[str] = SHOPPER_FEATURES) -> DataFrame:
    """``upload_id, n_rows, n_missing_cells, valid`` per upload.

    No upload is valid if ``uploads`` lacks a feature, whose cells then count as missing, or has a
    column that is no feature.
    """
    complete = feature_set_complete(uploads, features)
    absent = [c for c in features if c not in uploads.columns]
    uploads = uploads.select("*", *[F.lit(None).cast("double").alias(c) for c in absent])
    stats = upload_statistics(uploads, features)
    return stats.select(
        "upload_id",
        "n_rows",
        "n_missing_cells",
        ((F.col("n_missing_cells") == 0) & F.lit(complete)).alias("valid"),
    )


def score_batch(
    uploads: DataFrame,
    model,
    features: Sequence[str] = SHOPPER_FEATURES,
    scaling: str = "auto",
    limit: float = 5.0,
    fitted=None,
):
    """Score every row of every valid upload.

    Returns ``(predictions, rejected)``.  ``predictions`` has ``upload_id,
    user_id, prediction`` per row of an accepted upload, repeats kept.
    ``scaling='auto'`` standardizes an upload by its own mean and population
    deviation when any of its values exceeds ``limit``; ``'fitted'`` applies
    the stored ``fitted`` standardizer to every row; ``'none'`` uses values
    as given.  ``rejected`` lists invalid uploads with the reason.
    """
    if not feature_set_complete(uploads, features):
        raise ValueError("uploads must carry exactly the shopper features")
    stats = upload_statistics(uploads, features)
    accepted = stats.where(F.col("n_missing_cells") == 0)
    rejected = stats.where(F.col("n_missing_cells") > 0).select(
        "upload_id",
        "n_rows",
        F.concat(F.col("n_missing_cells").cast("string"), F.lit(" missing feature cells")).alias("reason"),
    )
    rows = uploads.select("upload_id", "user_id", *features)
    if scaling == "auto":
        joined = rows.join(accepted, "upload_id")
        unscaled = F.col("max_abs") > F.lit(limit)
        cols = []
        for c in features:
            std = F.col(f"std_{c}")
            z = F.when(std > 0, (F.col(c) - F.col(f"mean_{c}")) / std).otherwise(F.lit(0.0))
            cols.append(F.when(unscaled, z).otherwise(F.col(c)).alias(c))
        ready = joined.select("upload_id", "user_id", *cols)
    else:
        ready = rows.join(accepted.select("upload_id"), "upload_id", "left_semi")
        if scaling == "fitted":
            ready = fitted.transform(ready)
        elif scaling != "none":
            raise ValueError(f"unknown scaling {scaling!r}")
    scored = model.predict(ready)
    return scored.select("upload_id", "user_id", F.col("prediction").cast("int").alias("prediction")), rejected


def predict(df: DataFrame, model, features: Sequence[str] = SHOPPER_FEATURES, limit: float = 5.0) -> DataFrame:
    """Predict rows whose features are all known; only warn about large values.

    The warning needs one pass over the features; it is logged, never an error.
    """
    known = F.lit(True)
    for c in features:
        known = known & ~is_missing(c)
    rows = df.where(known)
    biggest = rows.agg(F.max(max_abs_value(features))).first()[0]
    if biggest is not None and biggest > limit:
        log.warning("input looks unscaled: largest absolute value %.3f exceeds %.1f", biggest, limit)
    return model.predict(rows)


def prediction_counts(predictions: DataFrame) -> DataFrame:
    """``label, n`` per predicted label, ascending by label."""
    return (
        predictions.groupBy(F.col("prediction").cast("int").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("label")
    )


def upload_label_counts(predictions: DataFrame, k: int = 6) -> DataFrame:
    """``upload_id, label, n, total`` for every upload and label 1..k, zero-filled.

    One grouped aggregate with a conditional count per label, unfolded into
    rows; no join is needed for the zero fill.
    """
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col("prediction") == F.lit(label)).alias(f"n_{label}") for label in range(1, k + 1)
    ]
    wide = predictions.groupBy("upload_id").agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(label).alias("label"), F.col(f"n_{label}").alias("n")) for label in range(1, k + 1)]
    )
    return wide.select("upload_id", "total", F.explode(pairs).alias("p")).select(
        "upload_id", F.col("p.label").alias("label"), F.col("p.n").alias("n"), "total"
    )


def decode_scenarios(scenarios: DataFrame) -> DataFrame:
    """Factor scores and diet switches of each distinct what-if shopper.

    Sliders ``habit``, ``health`` and ``time`` are divided by 100;
    ``frequency`` is taken as is; a missing input is 0 and a missing switch
    false.  The vegetarian switch is renamed ``veg_diet``.
    """
    def slider(c, scale):
        return (F.coalesce(F.col(c), F.lit(0)).cast("double") / F.lit(scale)).alias(c)

    return scenarios.dropDuplicates(["scenario_id"]).select(
        "scenario_id",
        slider("habit", 100.0),
        slider("frequency", 1.0),
        slider("health", 100.0),
        slider("time", 100.0),
        F.coalesce(F.col("veg"), F.lit(False)).alias("veg_diet"),
        F.coalesce(F.col("gf"), F.lit(False)).alias("gf"),
        F.coalesce(F.col("xlac"), F.lit(False)).alias("xlac"),
        F.coalesce(F.col("jon"), F.lit(False)).alias("jon"),
    )


def loading_matrix(loadings: DataFrame, factors=FACTOR_NAMES, features=SHOPPER_FEATURES):
    """The long ``factor, feature, loading`` table as a nested tuple, factors by features.

    It has factors x features entries, independent of the row count.
    """
    values = {(r["factor"], r["feature"]): r["loading"] for r in loadings.collect()}
    return tuple(tuple(float(values.get((f, j), 0.0)) for j in features) for f in factors)


def expand_factors(
    decoded: DataFrame,
    matrix,
    factors: Sequence[str] = FACTOR_NAMES,
    features: Sequence[str] = SHOPPER_FEATURES,
    keep: Sequence[str] = ("scenario_id",),
) -> DataFrame:
    """Each feature as the sum of factor score times loading; no mean or noise is added."""
    cols = []
    for j, feature in enumerate(features):
        total = F.lit(0.0)
        for f, factor in enumerate(factors):
            if matrix[f][j] != 0.0:
                total = total + F.col(factor) * F.lit(matrix[f][j])
        cols.append(total.alias(feature))
    extra = [c for c in decoded.columns if c not in keep and c not in factors]
    return decoded.select(*keep, *cols, *extra)


def apply_diet(expanded: DataFrame, shifts: Mapping[str, Mapping[str, float]] = DIET_SHIFTS) -> DataFrame:
    """Add the diet shifts, in z units, of every switch that is on; shifts add up.

    If any shifted feature is absent from the frame no shift is applied.
    """
    targets = {feature for rule in shifts.values() for feature in rule}
    if not targets <= set(expanded.columns):
        log.warning("diet shifts skipped: features %s are absent", sorted(targets - set(expanded.columns)))
        return expanded
    out = expanded
    for feature in sorted(targets):
        delta = F.lit(0.0)
        for switch, rule in shifts.items():
            if feature in rule:
                delta = delta + F.when(F.col(switch), F.lit(rule[feature])).otherwise(F.lit(0.0))
        out = out.withColumn(feature, F.col(feature) + delta)
    return out


def scenario_features(scenarios: DataFrame, matrix) -> DataFrame:
    """Decoded, expanded and diet-shifted features of each distinct scenario."""
    decoded = decode_scenarios(scenarios)
    expanded = expand_factors(decoded, matrix)
    shifted = apply_diet(expanded)
    return shifted.select("scenario_id", *SHOPPER_FEATURES)
