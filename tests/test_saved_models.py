"""Scoring with a model read from its path, on made-up shoppers, uploads and what-if inputs."""

import pytest
from pyspark.sql import functions as F

from cartlens.config import FACTOR_NAMES, PROFILE_MODES, PROFILE_SHARES, SHOPPER_FEATURES, ModelConfig
from cartlens.plans import jobs
from cartlens.sources import feature_store
from cartlens.streaming import stream_jobs


def shopper_table(spark, n):
    """Shoppers whose first feature tells their label; all others are noise or constant."""
    label = (F.col("id") % 3 + 1).cast("int")
    noise = [(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(100)) / 100).alias(c) for i, c in enumerate(SHOPPER_FEATURES[1:-1])]
    first, last = label.cast("double").alias(SHOPPER_FEATURES[0]), F.lit(0.1).alias(SHOPPER_FEATURES[-1])
    return spark.range(n).select(F.col("id").alias("user_id"), first, *noise, last, label.alias("label"))


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("features"))
    loadings = [(f, c, 0.1 * (i + 1)) for i, f in enumerate(FACTOR_NAMES) for c in SHOPPER_FEATURES]
    profile = [F.lit(0.5).alias(c) for c in PROFILE_SHARES] + [F.lit(1).alias(c) for c in PROFILE_MODES]
    types = spark.range(1, 4).select(F.col("id").cast("int").alias("label"), *profile)
    tables = {"factor_loadings": spark.createDataFrame(loadings, "factor string, feature string, loading double"), "order_types": types}
    feature_store.write_tables(spark, tables, folder)
    run = feature_store.latest_run(spark, folder)
    config = ModelConfig(model="logistic", n_classes=3)
    out = jobs.run_training_job(spark, shopper_table(spark, 240), str(tmp_path_factory.mktemp("training")), config, run)
    return folder, tables, out.model_path


def descriptions(spark):
    return spark.createDataFrame([(1, "old", 1), (1, "", 2), (2, "two", 3)], "label int, desc string, seq long")


def test_uploads_in_batch_and_stream(spark, trained, tmp_path):
    rows = shopper_table(spark, 60).withColumn(SHOPPER_FEATURES[0], F.col("label") * 100.0)
    rows = rows.withColumn("upload_id", (F.col("user_id") % 2).cast("long"))
    broken = rows.limit(2).withColumn("upload_id", F.lit(7).cast("long")).withColumn(SHOPPER_FEATURES[1], F.lit(None).cast("double"))
    uploads = rows.union(broken).drop("label")
    found = jobs.score_uploads_with(uploads, descriptions(spark), trained[2])
    result = {(r["upload_id"], r["label"]): (r["n"], r["total"], r["desc"]) for r in found.collect()}
    texts = {1: "", 2: "two"}
    assert result == {(u, k): (10 if k <= 3 else 0, 30, texts.get(k)) for u in (0, 1) for k in range(1, 7)}

    schema = {f.name: f.dataType for f in stream_jobs.SHOPPER_UPLOADS}
    typed = uploads.withColumn("label", F.lit(None).cast("int")).select(*(F.col(c).cast(t) for c, t in schema.items()))
    typed.repartition(3).write.parquet(str(tmp_path / "uploads"))
    stream_jobs.run_upload_scoring(spark, str(tmp_path / "uploads"), jobs.SavedModel.load(spark, trained[2]).model, str(tmp_path / "out"))
    streamed = stream_jobs.current_upload_counts(spark, str(tmp_path / "out")).select("upload_id", "label", "n", "total")
    assert {(u, k): (n, total) for u, k, n, total in streamed.collect()} == {k: v[:2] for k, v in result.items()}


def test_scenarios_need_factors_of_the_same_run(spark, trained):
    folder, tables, path = trained
    rows = [(1, 50, 1, 20, -30, False, None, True, False), (2, 50, 1, 20, -30, False, None, True, False), (3, *[None] * 8)]
    names = "scenario_id long, habit int, frequency int, health int, time int, veg boolean, gf boolean, xlac boolean, jon boolean"
    scenarios = spark.createDataFrame(rows, names)
    found = {r["scenario_id"]: r[1:] for r in jobs.score_scenarios_with(scenarios, descriptions(spark), folder, path).collect()}
    assert sorted(found) == [1, 2, 3] and found[1] == found[2] and found[1][0] in (1, 2, 3)
    feature_store.write_tables(spark, tables, folder)
    with pytest.raises(ValueError, match="feature run"):
        jobs.score_scenarios_with(scenarios, descriptions(spark), folder, path)
