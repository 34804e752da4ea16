"""Where shoppers stand, and their factor scores, against plain calculations."""

import numpy as np
import pytest

from cartlens.operators import factors as FA
from cartlens.operators.standing import shares_at_most


def test_shares_equal_counting(spark):
    rng = np.random.default_rng(6)
    table = [(i, float(rng.integers(4)), rng.normal() if i % 5 else None, float("nan") if i % 7 else 1.0) for i in range(200)]
    table += [(200, 0.1 + 0.2, None, None), (201, 0.3, -0.0, None), (202, -5.0, 0.0, None)]
    rows = spark.createDataFrame(table, "user_id long, a double, b double, c double").repartition(4)
    found = {r["user_id"]: tuple(r)[1:] for r in shares_at_most(rows, ("a", "b", "c")).collect()}
    assert len(found) == len(table)
    for column in range(3):
        values = {r[0]: round(r[column + 1], 9) for r in table if r[column + 1] is not None and r[column + 1] == r[column + 1]}
        for user, *_ in table:
            expected = None
            if user in values:
                expected = pytest.approx(sum(v <= values[user] for v in values.values()) / len(values))
            assert found[user][column] == expected


def test_factor_scores(spark):
    rng = np.random.default_rng(8)
    hidden = rng.normal(size=(3000, 2))
    x = hidden @ np.array([[2, 1, 0.5, 0, 0, 0], [0, 0, 0.5, 1, 1.5, 0]]) + rng.normal(size=(3000, 6)) * [0.1, 1, 1, 1, 0.5, 1]
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    covariance = x.T @ x / len(x)
    model = FA.refine_factors(covariance, FA.fit_factor_analysis(covariance, len(x), 2))
    # At the maximum, the model's variances are those of the data.
    assert np.diag(model.covariance()) == pytest.approx(np.ones(6), abs=1e-6)
    features = list("abcdef")
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "user_id long, " + ", ".join(f"{f} double" for f in features))
    scores = FA.factor_scores(rows, model, ("one", "two"), features, "user_id").orderBy("user_id").toPandas()[["one", "two"]].to_numpy()
    expected = x @ np.linalg.solve(model.covariance(), model.loadings.T)
    assert scores == pytest.approx(expected, abs=1e-6)
    spread = np.cov(scores.T, ddof=0)
    assert abs(spread[0, 1]) < 1e-6 and np.diag(spread).max() <= 1
    assert max(abs(np.corrcoef(scores[:, i], hidden[:, j])[0, 1]) for i in (0, 1) for j in (0, 1)) > 0.95
