"""Shopper and scoring reports against their reference SQL, and the rules that SQL doesn't state."""

import math

import pytest
from pyspark.sql import functions as F

from cartlens.config import SHOPPER_FEATURES
from cartlens.plans import scoring_reports
from cartlens.plans.model_reports import label_baskets_frame
from cartlens.plans.frames import FeatureFrames


@pytest.mark.parametrize("change,missing", [(lambda df: df, 0), (lambda df: df.withColumn("extra", F.lit(1)), 0), (lambda df: df.drop("veg"), 2)])
def test_uploads_need_exactly_the_features(spark, tmp_path, change, missing):
    rows = spark.createDataFrame([(7, u, *[0.5] * len(SHOPPER_FEATURES)) for u in (1, 2)], ["upload_id", "user_id", *SHOPPER_FEATURES])
    changed = change(rows)
    changed.write.parquet(str(tmp_path / "shopper_uploads.parquet"))
    found = scoring_reports.validate_scoring_input(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(7, 2, missing, changed.columns == rows.columns)]


def test_unknown_cluster_method_falls_back_to_kmeans(spark, small_dir, caplog):
    clean = FeatureFrames.load(spark, small_dir).cleaned.kept
    found, expected = (label_baskets_frame(clean, method)[0].select("order_id", "label") for method in ("nearest", "kmeans"))
    assert "unknown cluster method" in caplog.text
    assert sorted(found.collect()) == sorted(expected.collect())
    assert {r["label"] for r in expected.collect()} == set(range(1, 9))


def test_baskets_are_labelled_where_they_are(spark, small_dir, tmp_path):
    FeatureFrames.load(spark, small_dir).cleaned.kept.write.parquet(str(tmp_path / "baskets"))
    clean = spark.read.parquet(str(tmp_path / "baskets"))
    for method in ("gmm", "kmeans"):
        labelled, _ = label_baskets_frame(clean, method)
        assert "Join" not in labelled._jdf.queryExecution().analyzed().toString()
        assert labelled.columns == [*clean.columns, "label"]
        assert labelled.drop("label").exceptAll(clean).isEmpty() and labelled.count() == clean.count()
