"""The three end-to-end jobs, feature generation, training and batch scoring,
and the reports built on them, each as a function of ``(spark, data_dir)``.

Jobs write below a fresh folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).  Written tables are read back for the next
stage, which also cuts long lineages.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import FACTOR_NAMES, PROFILE_MODES, PROFILE_SHARES, SHOPPER_FEATURES, FeatureConfig, ModelConfig
from cartlens.operators import factors as FA
from cartlens.operators import order_types as OT
from cartlens.operators import scaling as SC
from cartlens.operators import scoring as SCO
from cartlens.operators import shoppers as S
from cartlens.operators import splits as SP
from cartlens.operators import training as TR
from cartlens.operators.metrics import scores_from_counts
from cartlens.plans.frames import FeatureFrames
from cartlens.plans.model_reports import label_baskets_frame
from cartlens.session import run_dir
from cartlens.sources import feature_store as FS
from cartlens.sources.tables import load_table

log = logging.getLogger(__name__)

# Settings of a coarser feature job, as an example of a settings file.
COARSE_SETTINGS = str(Path(__file__).with_name("coarse_features.json"))


@dataclass
class FeatureOutputs:
    folder: str
    written: DataFrame
    shoppers: DataFrame
    order_types: DataFrame
    factors: DataFrame


def run_feature_job(spark: SparkSession, data_dir: str, folder: str, config: FeatureConfig = FeatureConfig(),
                    fmt: str = "parquet") -> FeatureOutputs:
    """Baskets, order types, shoppers and factors from the raw tables, written to ``folder``."""
    frames = FeatureFrames.load(spark, data_dir, config).persist()
    cleaned = frames.cleaned
    report = cleaned.report().first()
    log.info("removed %d of %d baskets with missing values", report["n_removed"], report["n_input"])
    labelled, _ = label_baskets_frame(
        cleaned.kept, config.cluster_method, config.scale_clusters, config.seed, config.mixture
    )
    features = config.shopper_features
    order_types = OT.order_type_profiles(labelled)
    # The scaler, the factor moments and the written table all read the shoppers.
    shoppers = S.shopper_profiles(labelled, frames.totals, config=config).persist(StorageLevel.MEMORY_AND_DISK)
    scaled, _ = SC.standardize(shoppers, features, fill_null=0.0)
    moments = FA.moments(scaled, features)[None]
    model = FA.fit_factor_analysis(moments.covariance(), moments.n, len(FACTOR_NAMES))
    factors = FA.factor_table(spark, model, FACTOR_NAMES, features)
    tables = {
        "baskets": labelled,
        "order_types": order_types,
        "shoppers": shoppers,
        "factors": factors,
        "centroid_zscores": OT.centroid_zscores(order_types),
        "factor_loadings": FA.long_loadings(factors, features),
    }
    written = FS.write_tables(spark, tables, folder, fmt)
    shoppers.unpersist()
    labelled.unpersist()
    frames.unpersist()
    return FeatureOutputs(
        folder,
        written,
        read_shoppers(spark, folder, fmt),
        FS.read_table(spark, folder, "order_types", fmt=fmt),
        FS.read_table(spark, folder, "factors", fmt=fmt),
    )


def read_shoppers(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The stored shopper table with feature names from its columns and an int label."""
    df = FS.read_table(spark, folder, "shoppers", fmt=fmt)
    features = [c for c in df.columns if c not in ("user_id", "label")]
    return df.select("user_id", *features, F.col("label").cast("int").alias("label"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feature job; returns the stored shopper table."""
    return run_feature_job(spark, data_dir, run_dir(spark, "features")).shoppers


def build_features_configured(spark: SparkSession, data_dir: str, settings: str = COARSE_SETTINGS) -> DataFrame:
    """The whole feature job under settings from a JSON file, by default coarser sizes and fewer order types."""
    config = FeatureConfig.from_json(Path(settings).read_text())
    return run_feature_job(spark, data_dir, run_dir(spark, "features"), config).shoppers


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per feature table."""
    out = run_feature_job(spark, data_dir, run_dir(spark, "features"))
    return out.written.where(F.col("table").isin("baskets", "order_types", "shoppers", "factors"))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features, then reload the shopper table, order types and factors."""
    folder = run_dir(spark, "features")
    run_feature_job(spark, data_dir, folder)
    order_types = FS.read_table(spark, folder, "order_types")
    factors = FS.read_table(spark, folder, "factors")
    log.info("reloaded %d order types and %d factors", order_types.count(), factors.count())
    return read_shoppers(spark, folder)


@dataclass
class TrainingOutputs:
    model: TR.NextOrderClassifier
    scaler: SC.Standardizer
    metrics: DataFrame
    model_path: str
    splits_stamp: str
    split: DataFrame


def prepare_split(shoppers: DataFrame, config: ModelConfig, n_classes: int | None):
    """Standardized features (over all shoppers), a seeded split and training weights."""
    scaled, scaler = SC.standardize(shoppers, SHOPPER_FEATURES, fill_null=0.0)
    split = SP.train_test_split(scaled, "user_id", config.test_size, config.seed)
    train = SP.class_weights(split.where(F.col("split") == "train"), n_classes=n_classes)
    test = split.where(F.col("split") == "test").withColumn("weight", F.lit(None).cast("double"))
    rows = train.unionByName(test).persist(StorageLevel.MEMORY_AND_DISK)
    return rows, scaler


def save_scaling(spark: SparkSession, scaler: SC.Standardizer, model_path: str, feature_run: str) -> None:
    """Write a model's scaling statistics beside it. They come last, so a model with them is complete."""
    table = scaler.table(spark).withColumn("feature_run", F.lit(feature_run))
    table.write.mode("errorifexists").parquet(f"{model_path}-scaling")


@dataclass
class SavedModel:
    """A next-order model read from a path, its scaling statistics and the feature run it was fitted on."""

    model: TR.NextOrderClassifier
    scaler: SC.Standardizer
    feature_run: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        """Read a complete model; a missing part raises Spark's error for a path that doesn't exist."""
        scaling = spark.read.parquet(f"{path}-scaling")
        model = TR.NextOrderClassifier.load(path)
        scaler = SC.Standardizer.from_table(scaling, model.features, fill_null=0.0)
        return cls(model, scaler, scaling.first()["feature_run"])


def run_training_job(spark: SparkSession, shoppers: DataFrame, folder: str, config: ModelConfig = ModelConfig(),
                     feature_run: str = "") -> TrainingOutputs:
    """Scale, split, weight, fit, evaluate and store the next-order model.

    ``feature_run`` is the stamp of the run that made ``shoppers``; it is stored with the model.
    """
    rows, scaler = prepare_split(shoppers, config, config.n_classes)
    stamp = FS.write_splits(rows, f"{folder}/splits")
    stored = FS.read_splits(spark, f"{folder}/splits", stamp)
    train = stored.where(F.col("split") == "train")
    test = stored.where(F.col("split") == "test")
    model = TR.fit_classifier(train, config.model, weight="weight" if config.weighted else None,
                              seed=config.seed, params=config.params)
    path = FS.model_path(folder)
    model.save(path)
    save_scaling(spark, scaler, path, feature_run)
    counts = {(r["label"], r["prediction"]): r["n"] for r in
              model.predict(test).groupBy("label", "prediction").count().withColumnRenamed("count", "n").collect()}
    scores = scores_from_counts(counts)
    n_train = train.count()
    n_test = test.count()
    row = (n_train, n_test, *(scores[k] if scores else None for k in ("accuracy", "precision", "recall", "f1")))
    metrics = spark.createDataFrame([row], "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double")
    log.info("hold-out metrics: %s", row)
    return TrainingOutputs(model, scaler, metrics, path, stamp, stored)


def train_next_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job on freshly built features; one row of hold-out metrics."""
    features = run_feature_job(spark, data_dir, run_dir(spark, "features"))
    return run_training_job(spark, features.shoppers, run_dir(spark, "training")).metrics


def stored_splits(shoppers: DataFrame, folder: str) -> DataFrame:
    """Split labelled shoppers, store them with labels and class weights under one run stamp, and read them back."""
    rows, _ = prepare_split(shoppers, ModelConfig(), None)
    stamp = FS.write_splits(rows, folder)
    return FS.read_splits(shoppers.sparkSession, folder, stamp).select("user_id", "split", "label", "weight")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a trained model before saving and after loading it back in a new session."""
    features = run_feature_job(spark, data_dir, run_dir(spark, "features"))
    trained = run_training_job(spark, features.shoppers, run_dir(spark, "training"))
    try:
        trained.model.save(trained.model_path)
        raise RuntimeError("saving over an existing model succeeded")
    except Exception as err:
        if isinstance(err, RuntimeError):
            raise
        log.info("refused to overwrite %s", trained.model_path)
    loaded = TR.NextOrderClassifier.load(trained.model_path, session=spark.newSession())
    scaled = trained.scaler.transform(features.shoppers)
    before = trained.model.predict(scaled).select("user_id", F.col("prediction").alias("prediction_before"))
    after = loaded.predict(scaled).select("user_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "user_id")


def labelled_split(spark: SparkSession, data_dir: str, weighted: bool = True):
    features = run_feature_job(spark, data_dir, run_dir(spark, "features"))
    rows, scaler = prepare_split(features.shoppers, ModelConfig(), None)
    if not weighted:
        rows = rows.withColumn("weight", F.lit(1.0))
    return rows, features


def _family_report(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    rows, _ = labelled_split(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = TR.fit_classifier(train, family)
    path = FS.model_path(run_dir(spark, "training"))
    model.save(path)
    log.info("saved the %s model to %s", family, path)
    return model.predict(test).select("user_id", "label", "prediction")


def train_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_report(spark, data_dir, "linear_svc")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family_report(spark, data_dir, "logistic")


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Build features and train on them; returns the folder of the features and the path of the model."""
    folder = run_dir(spark, "features")
    features = run_feature_job(spark, data_dir, folder)
    run = FS.latest_run(spark, folder)
    trained = run_training_job(spark, features.shoppers, run_dir(spark, "training"), feature_run=run)
    return folder, trained.model_path


def score_uploads_with(uploads: DataFrame, descriptions: DataFrame, model_path: str) -> DataFrame:
    """The batch scoring job: check uploads, rescale unscaled ones, predict and count per order type.

    Only the saved model is read; nothing is fitted. Rejected uploads are logged with the reason.
    """
    saved = SavedModel.load(uploads.sparkSession, model_path)
    scored, rejected = SCO.score_batch(uploads, saved.model, saved.model.features)
    for r in rejected.toLocalIterator():
        log.warning("rejected upload %s: %s", r["upload_id"], r["reason"])
    counts = SCO.upload_label_counts(scored, ModelConfig().n_classes)
    return counts.join(OT.latest_descriptions(descriptions), "label", "left").select(
        "upload_id", "label", "n", "total", "desc"
    )


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score the uploaded shopper files with it."""
    _, model_path = train_and_save(spark, data_dir)
    uploads = load_table(spark, data_dir, "shopper_uploads").drop("label")
    return score_uploads_with(uploads, load_table(spark, data_dir, "order_type_descriptions"), model_path)


def score_scenarios_with(scenarios: DataFrame, descriptions: DataFrame, feature_folder: str, model_path: str) -> DataFrame:
    """Order type of each what-if shopper by stored factors and a saved model, with the type's profile.

    Raises ``ValueError`` if the model was not trained on the newest run in ``feature_folder``.
    """
    spark = scenarios.sparkSession
    saved, run = SavedModel.load(spark, model_path), FS.latest_run(spark, feature_folder)
    if saved.feature_run != run:
        raise ValueError(f"the model was trained on feature run {saved.feature_run!r}, the factors are of {run!r}")
    loadings = FS.read_table(spark, feature_folder, "factor_loadings", run=run)
    order_types = FS.read_table(spark, feature_folder, "order_types", run=run)
    shoppers = SCO.scenario_features(scenarios, SCO.loading_matrix(loadings))
    labelled = saved.model.predict(shoppers, "label").select("scenario_id", "label")
    known = OT.with_descriptions(order_types, OT.latest_descriptions(descriptions))
    return OT.lookup_order_type(labelled, known)


def score_scenarios_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and a model, then predict what-if shoppers from the stored files."""
    feature_folder, model_path = train_and_save(spark, data_dir)
    scenarios, descriptions = (load_table(spark, data_dir, t) for t in ("scenarios", "order_type_descriptions"))
    return score_scenarios_with(scenarios, descriptions, feature_folder, model_path).select(
        "scenario_id", "label", *PROFILE_SHARES, *PROFILE_MODES, "desc"
    )
