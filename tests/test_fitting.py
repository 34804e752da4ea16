"""Scaling, k-means and factor fits: exact on constant columns, independent of partitioning, and converged."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.operators import clustering, factors, order_types, scaling


def test_constant_columns_become_exactly_zero(spark):
    rows = spark.range(1000).select(F.lit(0.1).alias("a"), F.col("id").cast("double").alias("b")).repartition(3)
    scaled, _ = scaling.standardize(rows, ["a", "b"])
    assert {r["a"] for r in scaled.collect()} == {0.0}
    assert scaled.agg(F.stddev_pop("b")).first()[0] == pytest.approx(1.0)


def test_scaling_leaves_out_missing_cells_and_takes_no_wide_aggregate(spark, monkeypatch):
    rows = spark.createDataFrame([(1.0, None), (2.0, None), (None, None), (6.0, None)], "a double, b double").repartition(3)
    monkeypatch.setattr(type(rows), "agg", None)
    scaler = scaling.fit_standardizer(rows, ["a", "b"])
    assert scaler.means == (pytest.approx(3.0), None) and scaler.stds == (pytest.approx(np.std([1, 2, 6])), None)
    filled = scaling.fit_standardizer(rows, ["a", "b"], fill_null=0.0)
    assert filled.means == (pytest.approx(2.25), 0.0) and filled.stds == (pytest.approx(np.std([1, 2, 0, 6])), 0.0)


def test_kmeans_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(2)
    rows = [(i, *map(float, rng.normal(size=2) + 3 * np.array([i % 4, i % 3]))) for i in range(900)]
    points = spark.createDataFrame(rows, "order_id long, x double, y double")
    fits = [clustering.kmeans_fit(points.repartition(n), ["x", "y"], k=6) for n in (1, 3, 4)]
    labels = [dict(f.labels.collect()) for f in fits]
    assert labels[0] == labels[1] == labels[2] and set(labels[0].values()) == set(range(1, 7))
    best = min(clustering.kmeans_fit(points, ["x", "y"], k=6, seed=s).cost for s in range(4))
    assert fits[0].cost <= 1.01 * best


def test_kmeans_start_is_chosen_by_all_points(spark, monkeypatch):
    # Centres come from few rows, most of which miss the small far cluster.
    monkeypatch.setattr(clustering, "START_ROWS", 60)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 2)) + 6 * np.array([(i % 3, i % 2) for i in range(1500)])
    x[:45] += 40
    points = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "order_id long, x double, y double")
    tried = []
    compare = clustering.MX.nearest_moments
    monkeypatch.setattr(clustering.MX, "nearest_moments", lambda rows, columns, sets: tried.extend(sets) or compare(rows, columns, sets))
    chosen = np.array(clustering.starting_centers(points, ["x", "y"], 7, 903, "order_id"))
    costs = [((x[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum() for c in [chosen, *tried]]
    assert len(tried) == clustering.STARTS and costs[0] <= min(costs) * (1 + 1e-6)


def test_factor_fit_reaches_the_maximum_and_finds_planted_loadings():
    rng = np.random.default_rng(3)
    planted = rng.normal(size=(2, 12))
    noise = rng.uniform(0.2, 2.0, 12)
    covariance = planted.T @ planted + np.diag(noise)
    model = factors.fit_factor_analysis(covariance, 5000, 2)
    longer = factors.fit_factor_analysis(covariance, 5000, 2, tol=1e-9, max_iter=20_000)
    assert longer.log_likelihood - model.log_likelihood < 0.01
    assert np.allclose(model.loadings.T @ model.loadings, planted.T @ planted, atol=0.02)
    assert np.allclose(model.noise, noise, atol=0.02)


def test_descriptions_of_unknown_labels(spark):
    types = spark.createDataFrame([(1, "old"), (2, "kept")], "label int, desc string")
    texts = spark.createDataFrame([(1, "new", 1), (9, "nobody", 2)], "label int, desc string, seq long")
    with pytest.raises(order_types.UnknownLabel):
        order_types.apply_descriptions(types, texts)
    known = order_types.with_descriptions(types, order_types.latest_descriptions(texts))
    assert sorted(map(tuple, known.collect())) == [(1, "new"), (2, "kept")]


def test_kmeans_follows_only_points_between_clusters(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 2)) * (3, 1)
    points = spark.createDataFrame([tuple(map(float, r)) for r in x], "x double, y double")
    start, steps = x[:5], 0
    centers, last = start, None
    while last is None or (centers != last).any():
        last, steps = centers, steps + 1
        own = ((x[:, None] - last) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.array([x[own == j].mean(axis=0) for j in range(5)])
    passes = []
    one_pass = clustering.summed
    monkeypatch.setattr(clustering, "BORDER_ROWS", 1500)
    monkeypatch.setattr(clustering, "summed", lambda *args: passes.append(1) or one_pass(*args))
    found = clustering.settled_centers(clustering.MX.pack(points, ["x", "y"]), start, 300, 0.0)
    assert np.allclose(found, centers, atol=1e-9)
    assert len(passes) < steps / 2


def test_silhouettes_of_several_clusterings_share_few_blocks(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(700, 2)).round(1)
    labels = np.column_stack([1 + (x[:, 0] > 0), 1 + np.arange(700) % 3])
    labels[0, 1] = 4
    rows = [(i, *map(float, p), *map(int, own)) for i, (p, own) in enumerate(zip(x, labels, strict=True))]
    points = spark.createDataFrame(rows, "order_id long, x double, y double, a int, b int")
    found = clustering.silhouettes(points, ["x", "y"], ["a", "b"], block_size=300).orderBy("order_id").toPandas()
    distance = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    for name, own in zip("ab", labels.T, strict=True):
        sums = np.column_stack([distance[:, own == j].sum(axis=1) for j in np.unique(own)])
        size, place = np.bincount(own)[1:], np.arange(len(x))
        a = sums[place, own - 1] / np.maximum(size[own - 1] - 1, 1)
        means = sums / size
        means[place, own - 1] = np.inf
        b = means.min(axis=1)
        expected = np.where(size[own - 1] > 1, (b - a) / np.maximum(a, b), 0.0)
        assert np.allclose(found[f"s_{name}"], expected, atol=1e-9)
