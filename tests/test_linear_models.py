"""Linear models fitted together, against plain optimality conditions and the rows' own labels."""

import numpy as np
import pytest

from cartlens.operators.linear_models import LinearTask, confusion_counts, fit_linear_models
from cartlens.operators.scaling import fit_standardizer

FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3)) * [1, 20, 0] + [0, 50, 3]
    label = 1 + (x[:, 0] + rng.normal(size=600) > 0) + (x[:, 1] > 60)
    table = [(*map(float, r), int(y), i % 3) for i, (r, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(table, "a double, b double, c double, label int, fold int").repartition(3).cache()


def gradient(task, coefficients, x, label):
    """The objective's slope by central differences."""

    def objective(b):
        score = np.column_stack([x, np.ones(len(x))]) @ b.T
        weight = np.array(task.class_weights or [1] * 3)[label - 1]
        own = score[np.arange(len(x)), label - 1]
        if task.loss == "softmax":
            loss = weight @ (np.log(np.exp(score).sum(axis=1)) - own)
        else:
            side = np.where(np.arange(3) == label[:, None] - 1, 1, -1)
            loss = (weight[:, None] * np.maximum(0, 1 - side * score) ** 2).sum()
        return task.c * loss + (b[:, :-1] ** 2).sum() / 2

    out = np.zeros_like(coefficients)
    for i in np.ndindex(*out.shape):
        step = np.zeros_like(out)
        step[i] = 1e-6
        out[i] = (objective(coefficients + step) - objective(coefficients - step)) / 2e-6
    return out


def test_every_model_is_optimal_for_its_own_settings(spark, rows):
    scaler = fit_standardizer(rows, FEATURES)
    tasks = [
        LinearTask("softmax"),
        LinearTask("softmax", c=0.01, class_weights=(1.0, 0.5, 3.0), scaler=scaler),
        LinearTask("squared_hinge", scaler=scaler),
        LinearTask("squared_hinge", c=0.1, class_weights=(2.0, 1.0, 1.0), fold=1, scaler=scaler),
    ]
    models = fit_linear_models(rows, FEATURES, 3, tasks, "fold")
    data = rows.toPandas()
    for task, model in zip(tasks, models):
        assert model.converged and model.passes < 40
        own = data[data["fold"] != task.fold] if task.fold is not None else data
        x = task.inputs(own[list(FEATURES)].to_numpy())[:, :-1]
        slope = gradient(task, model.coefficients, x, own["label"].to_numpy())
        assert np.abs(slope).max() < 1e-2 * max(1, np.abs(x).max())
    counts = confusion_counts(rows, FEATURES, 3, models)
    expected = models[0].labels(data[list(FEATURES)].to_numpy())
    assert counts[0] == data.groupby(["label", expected]).size().to_dict()
    right = sum(n for (a, b), n in counts[0].items() if a == b)
    assert right > 1.2 * data["label"].value_counts().max()


def test_no_rows(spark, rows):
    with pytest.raises(ValueError, match="no rows"):
        fit_linear_models(rows.where("false"), FEATURES, 3, [LinearTask("softmax")])
