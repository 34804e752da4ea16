"""Statistical operators against brute-force versions on small built rows.

The rows are built here and include odd cases: repeated points, a
single-point cluster, a constant column and nulls.
"""

import math

import numpy as np
import pytest

from cartlens.operators import baskets as B
from cartlens.operators import clustering as CL
from cartlens.operators import factors as FA
from cartlens.operators import mixture as MX
from cartlens.operators import scaling as SC
from cartlens.operators import splits as SP

COLS = ("x", "y", "z")


def points_frame(spark, pts, labels):
    rows = [(i + 1, int(lab), *map(float, p)) for i, (p, lab) in enumerate(zip(pts, labels))]
    return spark.createDataFrame(rows, "order_id long, label int, x double, y double, z double")


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(7)
    centers = np.array([[0.0, 0.0, 0.0], [6.0, 0.0, 1.0], [0.0, 7.0, -2.0]])
    pts = np.vstack([c + rng.normal(scale=0.7, size=(20, 3)) for c in centers])
    labels = np.repeat([1, 2, 3], 20)
    # Odd rows: a repeated point and a cluster of one.
    pts = np.vstack([pts, pts[0], [[20.0, 20.0, 20.0]]])
    labels = np.concatenate([labels, [1, 4]])
    return pts, labels


def brute_silhouette(pts, labels):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(pts)):
        same = labels == labels[i]
        if same.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, labels == other].mean() for other in set(labels) if other != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_blocked_silhouette_equals_all_pairs(spark, blobs):
    pts, labels = blobs
    df = points_frame(spark, pts, labels)
    # A small block size makes many block pairs out of 62 points.
    row = CL.silhouette(df, COLS, block_size=7).first()
    assert row["n"] == len(pts)
    assert row["score"] == pytest.approx(brute_silhouette(pts, labels), abs=1e-9)


def test_calinski_harabasz_equals_dispersion_formula(spark, blobs):
    pts, labels = blobs
    row = CL.calinski_harabasz(points_frame(spark, pts, labels), COLS).first()
    mean = pts.mean(axis=0)
    ks = sorted(set(labels))
    between = sum((labels == k).sum() * ((pts[labels == k].mean(axis=0) - mean) ** 2).sum() for k in ks)
    within = sum(((pts[labels == k] - pts[labels == k].mean(axis=0)) ** 2).sum() for k in ks)
    n, k = len(pts), len(ks)
    assert row["score"] == pytest.approx((between / (k - 1)) / (within / (n - k)), rel=1e-9)


def test_kmeans_labels_nearest_final_centre(spark, blobs):
    pts, labels = blobs
    df = points_frame(spark, pts, labels)
    fit = CL.kmeans_fit(df, COLS, k=4, seed=903)
    got = {r["order_id"]: r["label"] for r in fit.labels.collect()}
    centers = np.array(fit.centers)
    for i, p in enumerate(pts):
        assert got[i + 1] == int(np.argmin(((centers - p) ** 2).sum(axis=1))) + 1


def test_mixture_from_labels_log_likelihood(spark, blobs):
    pts, labels = blobs
    keep = labels < 4
    pts, labels = pts[keep], labels[keep]
    df = points_frame(spark, pts, labels - 1)
    mix = MX.mixture_from_labels(df, COLS, "label", 3, "full", reg_covar=1e-6)
    ll = 0.0
    dens = np.zeros((len(pts), 3))
    for j in range(3):
        rows = pts[labels == j + 1]
        mu = rows.mean(axis=0)
        cov = np.cov(rows.T, ddof=0) + 1e-6 * np.eye(3)
        diff = pts - mu
        maha = np.einsum("ij,jk,ik->i", diff, np.linalg.inv(cov), diff)
        dens[:, j] = len(rows) / len(pts) * np.exp(-0.5 * maha) / math.sqrt((2 * math.pi) ** 3 * np.linalg.det(cov))
    ll = np.log(dens.sum(axis=1)).sum()
    assert mix.log_likelihood == pytest.approx(ll, rel=1e-9)
    assert mix.bic() == pytest.approx(-2 * ll + (3 * 3 + 2 + 3 * 6) * math.log(len(pts)), rel=1e-9)


def test_mixture_em_recovers_separated_blobs(spark, blobs):
    pts, labels = blobs
    keep = labels < 4
    df = points_frame(spark, pts[keep], labels[keep])
    mix = MX.fit_mixture(df, COLS, k=3, covariance_type="diag", seed=903)
    got = sorted(tuple(np.round(m, 0)) for m in mix.means)
    want = sorted(tuple(np.round(pts[labels == k].mean(axis=0), 0)) for k in (1, 2, 3))
    assert got == want
    assigned = {r["order_id"]: r["label"] for r in MX.assign(df, COLS, mix).collect()}
    # Points of one true blob all share one component.
    for k in (1, 2, 3):
        ids = [i + 1 for i in range(len(pts)) if keep[i] and labels[i] == k]
        assert len({assigned[i] for i in ids}) == 1


def test_large_mixtures_take_few_passes_and_fit_as_well(spark, monkeypatch):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(12_000, 3)) + 1.3 * rng.integers(0, 3, size=(12_000, 1))
    df = points_frame(spark, pts, np.ones(len(pts), int)).persist()
    plain = MX.fit_mixture(df, COLS, k=3)
    monkeypatch.setattr(MX, "SAMPLE_ROWS", 2_000)
    fit = MX.fit_mixture(df, COLS, k=3)
    assert fit.converged and fit.n == len(pts) and fit.n_iter < plain.n_iter
    assert all(after >= before - 1e-9 for before, after in zip(fit.history, fit.history[1:]))
    assert fit.log_likelihood > plain.log_likelihood - 2e-3 * len(pts)


def test_mixtures_fitted_together_equal_those_fitted_alone(spark, blobs):
    pts, labels = blobs
    df = points_frame(spark, pts, labels).persist()
    settings = [(2, "full"), (3, "tied"), (3, "spherical")]
    for setting, mix in zip(settings, MX.fit_mixtures(df, COLS, settings), strict=True):
        alone = MX.fit_mixture(df, COLS, *setting)
        assert np.allclose(mix.means, alone.means) and mix.n_iter == alone.n_iter
        assert math.isclose(mix.log_likelihood, MX.mixture_log_likelihood(df, COLS, mix), rel_tol=1e-9)
        found = df.drop("label").join(MX.assign(df, COLS, mix), "order_id")
        assert math.isclose(mix.dispersion, CL.calinski_harabasz(found, COLS).first()["score"], rel_tol=1e-6)
        assert mix.table(spark).count() == setting[0]


def test_moments_match_numpy(spark, blobs):
    pts, labels = blobs
    m = FA.moments(points_frame(spark, pts, labels), COLS)[None]
    assert m.n == len(pts)
    assert np.allclose(m.covariance(), np.cov(pts.T, ddof=0))
    grouped = FA.moments(points_frame(spark, pts, labels), COLS, group="label")
    assert sum(g.n for g in grouped.values()) == len(pts)


def test_standardize_population_deviation_and_constant_column(spark):
    rows = [(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 4.0, 5.0), (4, None, 5.0)]
    df = spark.createDataFrame(rows, "id long, a double, c double")
    out, scaler = SC.standardize(df, ["a", "c"], fill_null=0.0)
    vals = np.array([1.0, 2.0, 4.0, 0.0])
    want = (vals - vals.mean()) / vals.std()
    got = {r["id"]: (r["a"], r["c"]) for r in out.collect()}
    for i, w in enumerate(want, start=1):
        assert got[i][0] == pytest.approx(w)
        assert got[i][1] == 0.0


@pytest.mark.parametrize("n,fraction", [(1, 0.25), (7, 0.25), (400, 0.25), (401, 0.1)])
def test_split_has_exact_test_count_and_repeats(spark, n, fraction):
    df = spark.createDataFrame([(i * 7919,) for i in range(n)], "user_id long")
    first = {r["user_id"]: r["split"] for r in SP.train_test_split(df, "user_id", fraction, 903).collect()}
    again = {r["user_id"]: r["split"] for r in SP.train_test_split(df, "user_id", fraction, 903).collect()}
    assert len(first) == n
    assert sum(v == "test" for v in first.values()) == math.ceil(fraction * n)
    assert first == again


def test_class_weights_balance_classes(spark):
    labels = [1] * 6 + [2] * 3 + [3]
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "user_id long, label int")
    got = {r["label"]: r["weight"] for r in SP.class_weights(df).collect()}
    assert got == {1: pytest.approx(10 / 18), 2: pytest.approx(10 / 9), 3: pytest.approx(10 / 3)}


def test_repeated_orders_count_once_without_sorting(spark, capsys):
    rows = [(1, 7, "prior", 1, 2, 3, None)] * 3 + [(2, 7, "train", 2, 2, 3, 4.0)]
    names = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int"
    orders = B.distinct_orders(spark.createDataFrame(rows, names + ", days_since_prior_order double"))
    assert sorted(r["order_id"] for r in orders.collect()) == [1, 2]
    orders.explain()
    assert "Sort" not in capsys.readouterr().out
