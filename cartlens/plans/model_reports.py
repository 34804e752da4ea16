"""Clustering and factor reports, each a function of ``(spark, data_dir)``.

The clustering points and the standardized shopper table are persisted while
a report makes several passes over them (EM iterations, sweeps, folds).
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import CLUSTER_COLUMNS, FACTOR_NAMES, SHOPPER_FEATURES, KMeansConfig, MixtureConfig
from cartlens.operators import clustering as CL
from cartlens.operators import factors as FA
from cartlens.operators import mixture as MX
from cartlens.operators.splits import assign_folds
from cartlens.plans.frames import FeatureFrames
from cartlens.plans.shopper_reports import shopper_features, standardize_shoppers
from cartlens.session import run_dir

log = logging.getLogger(__name__)


def clustering_points(spark: SparkSession, data_dir: str, scale: bool = True) -> DataFrame:
    clean = FeatureFrames.load(spark, data_dir).cleaned.kept
    points, _ = CL.cluster_points(clean, scale)
    return points


def fit_gmm(points: DataFrame, config: MixtureConfig = MixtureConfig()) -> MX.Mixture:
    return MX.fit_mixture(
        points,
        CLUSTER_COLUMNS,
        config.n_components,
        config.covariance_type,
        config.seed,
        config.reg_covar,
        config.tol,
        config.max_iter,
    )


def cluster_kmeans(spark: SparkSession, data_dir: str, config: KMeansConfig = KMeansConfig()) -> DataFrame:
    """Eight order types by k-means over the standardized basket inputs."""
    points = clustering_points(spark, data_dir)
    result = CL.kmeans_fit(points, CLUSTER_COLUMNS, config.k, config.seed, config.max_iter, config.tol)
    log.info("k-means within-cluster sum of squares %.6f", result.cost)
    return result.labels


def cluster_gmm(spark: SparkSession, data_dir: str, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Six order types by a full-covariance Gaussian mixture, hard assignment."""
    points = clustering_points(spark, data_dir)
    mix = fit_gmm(points, config)
    log.info("mixture: %d iterations, converged %s, log-likelihood %.4f", mix.n_iter, mix.converged, mix.log_likelihood)
    return MX.assign(points, CLUSTER_COLUMNS, mix)


def typed_baskets(clean: DataFrame, method: str, scale: bool, seed: int, mixture: MixtureConfig):
    """Complete baskets with their cluster as ``label``, persisted, and the fitted clustering."""
    points, scaler = CL.cluster_points(clean, scale, persist=False)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_gmm(points, mixture) if method == "gmm" else CL.kmeans_fit(points, CLUSTER_COLUMNS, KMeansConfig().k, seed)
    points.unpersist()
    # Whole baskets are labelled where they are, beside their inputs as the clustering saw them.
    inputs = [f"input_{c}" for c in CLUSTER_COLUMNS]
    values = scaler.expressions() if scaler else [F.col(c).cast("double") for c in CLUSTER_COLUMNS]
    rows = clean.select("*", *(value.alias(name) for name, value in zip(inputs, values, strict=True)))
    if method == "gmm":
        labelled = MX.with_component(rows, inputs, model, clean.columns)
    else:
        labelled = CL.with_nearest(rows, inputs, {"label": np.array(model.centers)}, clean.columns)
    return labelled.persist(StorageLevel.MEMORY_AND_DISK), model


def label_baskets_frame(
    clean: DataFrame, method: str = "gmm", scale: bool = True, seed: int = 903, mixture: MixtureConfig = MixtureConfig()
):
    """Complete baskets with a 1-based order type, persisted, and the fitted clustering.

    The caller keeps what ``clean`` comes from, since several passes read it.
    ``method`` is ``gmm`` (``mixture``, by default six full components) or ``kmeans``
    (eight clusters); anything else warns and uses k-means.  The clustering
    score and the cluster sizes are logged.
    """
    if method not in ("gmm", "kmeans"):
        log.warning("unknown cluster method %r, using kmeans", method)
        method = "kmeans"
    labelled, model = typed_baskets(clean, method, scale, seed, mixture)
    sizes = sorted((r["label"], r["n"]) for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect())
    log.info("cluster score (Calinski-Harabasz) %.4f; sizes %s", model.dispersion, sizes)
    # A component may win no basket; the others then close ranks.
    used = [label for label, _ in sizes]
    if used != list(range(1, len(used) + 1)):
        labelled = labelled.withColumn("label", F.array_position(F.array(*map(F.lit, used)), F.col("label")).cast("int"))
    return labelled, model


def label_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = FeatureFrames.load(spark, data_dir).persist().cleaned.kept
    labelled, _ = label_baskets_frame(clean)
    return labelled


def kmeans_sweep(spark: SparkSession, data_dir: str, ks=range(4, 13), seed: int = 903) -> DataFrame:
    """Silhouette and Calinski-Harabasz of k-means for each k; the best silhouette is chosen, refit and saved."""
    points = clustering_points(spark, data_dir)
    centers = CL.kmeans_sizes(points, CLUSTER_COLUMNS, ks, seed)
    labels = [f"label_{k}" for k in ks]
    scored = CL.with_nearest(points, CLUSTER_COLUMNS, dict(zip(labels, centers, strict=True)))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    means = CL.silhouettes(scored, CLUSTER_COLUMNS, labels).agg(*(F.avg(f"s_{c}") for c in labels)).first()
    rows = [
        (int(k), float(sil), float(CL.calinski_harabasz(scored, label=c).first()["score"]))
        for k, c, sil in zip(ks, labels, means, strict=True)
    ]
    scored.unpersist()
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    kept = CL.kmeans_fit(points, CLUSTER_COLUMNS, best, seed)
    path = run_dir(spark, "clusterings")
    kept.labels.write.parquet(path)
    log.info("chosen k = %d, refit cost %.6f, labels saved to %s", best, kept.cost, path)
    out = [(k, s, c, k == best) for k, s, c in rows]
    return spark.createDataFrame(out, "k int, silhouette double, calinski_harabasz double, chosen boolean")


SWEEP_TYPES = ("full", "tied", "diagonal", "spherical")


def gmm_sweep(spark: SparkSession, data_dir: str, ks=range(4, 13), types=SWEEP_TYPES, seed: int = 903) -> DataFrame:
    """BIC and Calinski-Harabasz of every mixture size and covariance type; the lowest BIC is refit and saved."""
    points = clustering_points(spark, data_dir)
    settings = [(k, t) for t in types for k in ks]
    fits = MX.fit_mixtures(points, CLUSTER_COLUMNS, settings, seed)
    rows = [(t, int(k), float(m.bic()), m.dispersion) for (k, t), m in zip(settings, fits, strict=True)]
    best = min(rows, key=lambda r: (r[2], r[1], types.index(r[0])))[:2]
    path = run_dir(spark, "mixtures")
    fit_gmm(points, MixtureConfig(n_components=best[1], covariance_type=best[0], seed=seed)).table(spark).write.parquet(path)
    log.info("chosen: %s covariance, %d components, saved to %s", *best, path)
    out = [(*r, r[:2] == best) for r in rows]
    return spark.createDataFrame(out, "covariance_type string, k int, bic double, calinski_harabasz double, chosen boolean")


def standardized_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, _ = standardize_shoppers(shopper_features(spark, data_dir))
    return scaled


def fit_factors(scaled: DataFrame, k: int = 4, tol: float = 0.01, max_iter: int = 1000) -> FA.FactorModel:
    m = FA.moments(scaled, SHOPPER_FEATURES)[None]
    return FA.fit_factor_analysis(m.covariance(), m.n, k, tol, max_iter)


def factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four unrotated maximum-likelihood factors of the standardized shopper features."""
    model = fit_factors(standardized_shoppers(spark, data_dir))
    return FA.factor_table(spark, model, FACTOR_NAMES, SHOPPER_FEATURES)


def factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.long_loadings(factor_analysis(spark, data_dir), SHOPPER_FEATURES)


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """All principal components of the standardized shopper features."""
    m = FA.moments(standardized_shoppers(spark, data_dir), SHOPPER_FEATURES)[None]
    return FA.pca_table(spark, FA.fit_pca(m.covariance(ddof=1)), SHOPPER_FEATURES)


def select_dimensions(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 903) -> DataFrame:
    """Five-fold held-out log-likelihood of PCA and factor models of several sizes."""
    scaled = assign_folds(standardized_shoppers(spark, data_dir), folds, "user_id", seed)
    per_fold = FA.moments(scaled, SHOPPER_FEATURES, group="fold")
    pca_counts = list(range(0, 50, 7))
    fa_counts = sorted(set(pca_counts) | set(range(10)))
    scores = FA.select_dimensions(per_fold, fa_counts, pca_counts)
    rows = [(model, int(q), float(v)) for (model, q), v in sorted(scores.items())]
    return spark.createDataFrame(rows, "model string, n_components int, mean_loglik double")

