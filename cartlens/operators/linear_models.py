"""Many linear classifiers fitted together, each pass over the rows serving all of them.

Every pass sums, for each model, its loss, gradient and second derivatives over the rows; a Newton
step on the driver then gives the next coefficients. Models differ in loss, strength, weights,
scaling and the fold that they leave out, and each stops by itself. Only matrices of the size of the
features reach the driver, however many rows there are.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.operators.scaling import Standardizer

log = logging.getLogger(__name__)

# Coefficients are final once a further step would lower the loss by less than this share of it.
TOLERANCE = 1e-8
MAX_PASSES = 200
# Rows that a task of a pass reads at least, if there are as many.
ROWS_PER_TASK = 10_000
# Sums of at most this many tasks go straight to the driver; those of more are added up in tasks first.
DIRECT_TASKS = 4


@dataclass(frozen=True)
class LinearTask:
    """One model to fit.

    ``loss`` is ``softmax`` (multinomial logistic) or ``squared_hinge`` (support vectors, one class
    against the rest). ``c`` is the inverse strength of the penalty on all coefficients but the
    intercepts. ``class_weights`` weighs each row by its label, ``fold`` leaves out the rows of one
    fold, and ``scaler`` standardizes the features first.
    """

    loss: str
    c: float = 1.0
    class_weights: tuple[float, ...] | None = None
    fold: int | None = None
    scaler: Standardizer | None = None

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """The features as this model sees them, and a column of ones for the intercept."""
        if self.scaler:
            spread = np.array(self.scaler.stds, float)
            x = np.where(spread > 0, (x - np.array(self.scaler.means)) / np.where(spread > 0, spread, 1), 0.0)
        return np.column_stack([x, np.ones(len(x))])

    def sums(
        self, x: np.ndarray, label: np.ndarray, coefficients: np.ndarray, row_weight: np.ndarray | None = None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient (classes x inputs) and second derivatives (a matrix for each pair of classes)."""
        k, d = coefficients.shape
        x = self.inputs(x)
        weight = np.array(self.class_weights)[label] if self.class_weights else np.ones(len(x))
        if row_weight is not None:
            weight = weight * row_weight
        score = x @ coefficients.T
        truth = np.zeros_like(score)
        truth[np.arange(len(x)), label] = 1.0
        second = np.zeros((k, k, d, d))
        if self.loss == "softmax":
            top = score.max(axis=1, keepdims=True)
            total = top[:, 0] + np.log(np.exp(score - top).sum(axis=1))
            p = np.exp(score - total[:, None])
            loss = weight @ (total - score[np.arange(len(x)), label])
            for a in range(k):
                for b in range(a, k):
                    bend = weight * p[:, a] * ((a == b) - p[:, b])
                    second[a, b] = second[b, a] = (x * bend[:, None]).T @ x
            return loss, (weight[:, None] * (p - truth)).T @ x, second
        side = 2 * truth - 1
        gap = np.maximum(1 - side * score, 0)
        loss = (weight[:, None] * gap**2).sum()
        for a in range(k):
            inside = gap[:, a] > 0
            second[a, a] = 2 * (x[inside] * weight[inside, None]).T @ x[inside]
        return loss, -2 * (weight[:, None] * gap * side).T @ x, second


@dataclass
class LinearModel:
    task: LinearTask
    coefficients: np.ndarray
    converged: bool = False
    passes: int = 0

    def labels(self, x: np.ndarray) -> np.ndarray:
        """The 1-based label with the highest score, the lower one of equals."""
        return (self.task.inputs(x) @ self.coefficients.T).argmax(axis=1) + 1


class _Newton:
    """Newton's method with shorter steps where the loss would rise."""

    def __init__(self, task: LinearTask, classes: int, inputs: int, tolerance: float):
        self.task, self.tolerance = task, tolerance
        self.trial = self.best = np.zeros((classes, inputs))
        self.loss, self.slope, self.step, self.move = np.inf, 0.0, 1.0, None
        self.done, self.passes = False, 0

    def learn(self, loss: float, gradient: np.ndarray, second: np.ndarray) -> None:
        k, d = self.trial.shape
        self.passes += 1
        penalty = np.full((k, d), 1 / self.task.c)
        penalty[:, -1] = 0.0
        loss += (penalty * self.trial**2).sum() / 2
        if loss > self.loss + 1e-4 * self.step * self.slope:
            self.step /= 2
            self.done = self.step < 1e-9
            self.trial = self.best + self.step * self.move
            return
        gradient = (gradient + penalty * self.trial).ravel()
        matrix = second.transpose(0, 2, 1, 3).reshape(k * d, k * d) + np.diag(penalty.ravel())
        # Equal shifts of all intercepts change nothing; a touch of penalty makes the step unique.
        matrix[np.diag_indices(k * d)] += 1e-9 * max(matrix.diagonal().max(), 1e-9)
        self.best, self.loss, self.step = self.trial, loss, 1.0
        self.move = -np.linalg.solve(matrix, gradient).reshape(k, d)
        self.slope = float(gradient @ self.move.ravel())
        self.done = -self.slope <= self.tolerance * max(loss, 1e-12)
        self.trial = self.best + self.move


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v, float) for v in table["sums"].to_pylist())
    return pa.table({"model": table["model"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def pass_tasks(rows: DataFrame) -> int:
    """How many tasks a pass over some rows should have; each costs as much as thousands of rows."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def summed(
    rows: DataFrame, models: int, sums: Callable[..., Iterator[np.ndarray]], tasks: int, read: Callable = _matrix
) -> list[np.ndarray]:
    """For each of ``models``, the sum over all rows of what ``sums`` yields for blocks of them.

    ``read`` turns an Arrow batch into the argument of ``sums``.
    """

    def run(batches):
        totals = [0.0] * models
        for batch in batches:
            if batch.num_rows:
                for i, values in enumerate(sums(read(batch))):
                    totals[i] = totals[i] + values
        found = [(i, t.tobytes()) for i, t in enumerate(totals) if not np.isscalar(t)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in found], pa.int32()), pa.array([t for _, t in found], pa.binary())], ["model", "sums"]
        )

    schema = "model int, sums binary"
    parts = rows.coalesce(tasks).mapInArrow(run, schema)
    if tasks > DIRECT_TASKS:
        parts = parts.groupBy("model").applyInArrow(_add_up, schema)
    totals = [0.0] * models
    for row in parts.toArrow().to_pylist():
        totals[row["model"]] = totals[row["model"]] + np.frombuffer(row["sums"])
    return [] if np.isscalar(totals[0]) else totals


def fit_linear_models(
    rows: DataFrame, features: Sequence[str], classes: int, tasks: Sequence[LinearTask], fold: str | None = None,
    weight: str | None = None, max_passes: int = MAX_PASSES, tolerance: float = TOLERANCE,
) -> list[LinearModel]:
    """Fit every task on the same rows: ``features``, a 1-based ``label`` and, if needed, the ``fold`` and ``weight`` columns.

    Missing features count as 0. ``rows`` are read once for each step of the slowest model, so the
    caller should keep them. Raises ``ValueError`` if there are none.
    """
    d = len(features)
    extra = [c for c in (fold, weight) if c]
    data = rows.select(*features, "label", *extra).fillna(0.0, subset=list(features))
    tasks_of_pass = pass_tasks(data)
    states = [_Newton(task, classes, d + 1, tolerance) for task in tasks]
    for _ in range(max_passes):
        active = [s for s in states if not s.done]
        if not active:
            break
        trials = [(s.task, s.trial) for s in active]

        def sums(block, trials=trials):
            for task, trial in trials:
                kept = block if task.fold is None else block[block[:, d + 1] != task.fold]
                row_weight = kept[:, -1] if weight else None
                loss, gradient, second = task.sums(kept[:, :d], kept[:, d].astype(int) - 1, trial, row_weight)
                yield np.concatenate([[loss], gradient.ravel(), second.ravel()])

        found = summed(data, len(active), sums, tasks_of_pass)
        if not found:
            raise ValueError("there are no rows to learn from")
        for state, values in zip(active, found, strict=True):
            k, size = classes, classes * (d + 1)
            state.learn(values[0], values[1 : size + 1].reshape(k, d + 1), values[size + 1 :].reshape(k, k, d + 1, d + 1))
    for state in states:
        if not state.done:
            log.warning("the %s model with C = %g stopped after %d passes", state.task.loss, state.task.c, max_passes)
    return [LinearModel(s.task, s.best, s.done, s.passes) for s in states]


def confusion_counts(
    rows: DataFrame, features: Sequence[str], classes: int, models: Sequence, fold: str | None = None
) -> list[dict]:
    """For each model, the rows by true and predicted label, all in one pass.

    A model has ``labels(x)``. With ``fold``, each sees only the rows of the fold that its task left out.
    """
    d = len(features)
    data = rows.select(*features, "label", *([fold] if fold else [])).fillna(0.0, subset=list(features))

    def sums(block):
        for model in models:
            kept = block if fold is None else block[block[:, d + 1] == model.task.fold]
            cell = (kept[:, d].astype(int) - 1) * classes + model.labels(kept[:, :d]) - 1
            yield np.bincount(cell, minlength=classes * classes).astype(float)

    found = summed(data, len(models), sums, pass_tasks(data)) or [np.zeros(classes**2)] * len(models)
    return [
        {(i // classes + 1, i % classes + 1): int(n) for i, n in enumerate(counts) if n} for counts in found
    ]
