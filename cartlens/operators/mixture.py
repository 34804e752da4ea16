"""Gaussian mixtures fitted by expectation-maximisation as Spark passes.

Each iteration is one pass over the points: every Arrow batch computes, per
component, the summed responsibility and the first and second moments of
its rows plus their log-likelihood, and a grouped sum adds the batches up.
Several mixtures are fitted together, all in the same pass.
Only these k x d x d numbers reach the driver, which updates the weights,
means and covariances (full, tied, diagonal or spherical).  The points are
read, never moved between tasks.

Covariance updates add ``reg_covar`` to the diagonal, iteration stops when
the mean log-likelihood gains less than ``tol`` or after ``max_iter``
passes, and the start is the hard assignment of a seeded k-means.  On large
tables a sample brings the mixtures close to their end before these passes.
Components are numbered by weight, largest first, then by mean.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cartlens.operators.linear_models import pass_tasks

log = logging.getLogger(__name__)

COVARIANCE_TYPES = ("full", "tied", "diag", "spherical")
ALIASES = {"diagonal": "diag"}
# k-means starts of different sizes that run at once.
START_PARALLELISM = 4
LOG_2PI = float(np.log(2.0 * np.pi))


def covariance_type_name(name: str) -> str:
    name = ALIASES.get(name, name)
    if name not in COVARIANCE_TYPES:
        raise ValueError(f"unknown covariance type {name!r}")
    return name


@dataclass
class Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    covariance_type: str = "full"
    log_likelihood: float = float("nan")
    dispersion: float = float("nan")
    n: int = 0
    n_iter: int = 0
    converged: bool = False
    history: list = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.weights)

    @property
    def d(self) -> int:
        return self.means.shape[1]

    def full_covariances(self) -> np.ndarray:
        k, d = self.k, self.d
        c = self.covariances
        if self.covariance_type == "full":
            return c
        if self.covariance_type == "tied":
            return np.repeat(c[None, :, :], k, axis=0)
        if self.covariance_type == "diag":
            return np.stack([np.diag(v) for v in c])
        return np.stack([np.eye(d) * v for v in c])

    def n_parameters(self) -> int:
        k, d = self.k, self.d
        cov = {
            "full": k * d * (d + 1) // 2,
            "tied": d * (d + 1) // 2,
            "diag": k * d,
            "spherical": k,
        }[self.covariance_type]
        return k * d + (k - 1) + cov

    def bic(self) -> float:
        return -2.0 * self.log_likelihood + self.n_parameters() * np.log(self.n)

    def table(self, spark: SparkSession) -> DataFrame:
        """A row for each component: its label, weight, mean and full covariance."""
        parts = zip(self.weights.tolist(), self.means.tolist(), self.full_covariances().tolist(), strict=True)
        rows = [(label, *part) for label, part in enumerate(parts, 1)]
        return spark.createDataFrame(rows, "label int, weight double, mean array<double>, covariance array<array<double>>")


def _log_prob(x: np.ndarray, weights, means, root, logdet) -> np.ndarray:
    """Log of weight times density, per component and row. ``root`` are the inverse Cholesky factors."""
    out = np.empty((len(weights), len(x)))
    for j in range(len(weights)):
        sol = root[j] @ (x - means[j]).T
        out[j] = np.log(weights[j]) - 0.5 * (x.shape[1] * LOG_2PI + logdet[j] + np.einsum("ij,ij->j", sol, sol))
    return out


def _factor(covs: np.ndarray):
    chol = np.linalg.cholesky(covs)
    logdet = 2.0 * np.sum(np.log(np.diagonal(chol, axis1=1, axis2=2)), axis=1)
    return chol, logdet


# Points of the sample on which the mixtures of a table take their first steps, if it has several times as many.
SAMPLE_ROWS, LEAST_SAMPLED = 50_000, 4

# Rows that a task works on at once, few enough for the processor's cache.
BLOCK_ROWS = 2048

# Rows (the columns, then a label if asked for) and their products to responsibilities (components x rows) and
# summed log-likelihood.
Respond = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float]]


def pack(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The points as ``block``s of doubles, row after row. Fits keep these, since reading single values takes longer than using them."""

    def blocks(batches):
        for batch in batches:
            rows = read_points(batch, len(columns))
            parts = [rows[at : at + BLOCK_ROWS].tobytes() for at in range(0, len(rows), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["block"])

    rows = points.select(*columns)
    return rows.coalesce(pass_tasks(rows)).mapInArrow(blocks, "block binary")


def read_points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The rows of packed or of plain points as a matrix."""
    if batch.schema.names == ["block"]:
        return np.frombuffer(b"".join(batch["block"].to_pylist())).reshape(-1, width)
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.float64)


def _products(x: np.ndarray) -> np.ndarray:
    """One, the columns, and the product of each two columns, each in a row. Densities and moments are sums of these.

    Few long rows are several times faster to work on than many short ones.
    """
    n, d = x.shape
    out = np.empty((1 + d + d * (d + 1) // 2, n))
    out[0], out[1 : d + 1] = 1.0, x.T
    at = d + 1
    for i in range(d):
        np.multiply(out[1 + i : d + 1], out[1 + i], out=out[at : at + d - i])
        at += d - i
    return out


def _one_hot(own: np.ndarray, k: int) -> np.ndarray:
    resp = np.zeros((k, len(own)))
    resp[own, np.arange(len(own))] = 1.0
    return resp


def _posteriors(mix: Mixture, hard: bool = False) -> Respond:
    """Posterior responsibilities; with ``hard``, each row wholly belongs to its likeliest component."""
    weights, means, d = mix.weights, mix.means, mix.d
    chol, logdet = _factor(mix.full_covariances())
    root = np.linalg.inv(chol)
    precision = np.transpose(root, (0, 2, 1)) @ root
    linear = np.einsum("kde,ke->kd", precision, means)
    constant = np.log(weights) - 0.5 * (d * LOG_2PI + logdet + (linear * means).sum(axis=1))
    upper = np.triu_indices(d)
    # Products of two different columns stand for both orders.
    square = precision[:, upper[0], upper[1]] * np.where(upper[0] == upper[1], -0.5, -1.0)
    factors = np.column_stack([constant, linear, square])

    def respond(_, products):
        lp = factors @ products
        top = lp.max(axis=0)
        share = np.exp(lp - top)
        total = share.sum(axis=0)
        return _one_hot(lp.argmax(axis=0), len(weights)) if hard else share / total, (top + np.log(total)).sum()

    return respond


def _nearest(centers: np.ndarray, k: int) -> Respond:
    """Each row wholly belongs to its nearest centre; the squared distances are summed in place of a likelihood."""

    def respond(x, _):
        distance = np.maximum((x**2).sum(axis=1) - 2 * centers @ x.T + (centers**2).sum(axis=1)[:, None], 0.0)
        return _one_hot(distance.argmin(axis=0), k), distance.min(axis=0).sum()

    return respond


def nearest_moments(points: DataFrame, columns: Sequence[str], centers: Sequence[np.ndarray]):
    """For each set of centres: the summed squared distance to the nearest one, and moments by nearest centre."""
    return _moments_pass(points, columns, [(len(c), _nearest(c, len(c))) for c in centers])


def _moments_pass(points: DataFrame, columns: Sequence[str], models: Sequence[tuple[int, Respond]], label: str | None = None):
    """Log-likelihood, summed responsibilities and moments of all points, for each model (its size and ``Respond``)."""
    d = len(columns)
    cols = [*columns, *([label] if label else [])]
    width = 1 + d + d * (d + 1) // 2
    ends = np.cumsum([1 + k * width for k, _ in models])

    def stats(batches):
        total = np.zeros(ends[-1])
        for batch in batches:
            _add_moments(total, read_points(batch, len(cols)), d, models)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["pos", "value"])

    summed = (
        (points if points.columns == ["block"] else points.select(*cols))
        .mapInArrow(stats, "pos int, value double")
        .groupBy("pos")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    total = np.zeros(ends[-1])
    total[summed["pos"]] = summed["value"]
    return _split_moments(total, d, models)


def _add_moments(total: np.ndarray, table: np.ndarray, d: int, models: Sequence[tuple[int, Respond]]) -> None:
    """Add the likelihoods and moments of the rows of ``table`` to ``total``, model after model."""
    width = 1 + d + d * (d + 1) // 2
    for at in range(0, len(table), BLOCK_ROWS):
        rows = table[at : at + BLOCK_ROWS]
        products = _products(rows[:, :d])
        found = [respond(rows, products) for _, respond in models]
        moments = np.vstack([resp for resp, _ in found]) @ products.T
        end = 0
        for (k, _), (_, ll) in zip(models, found, strict=True):
            end += 1 + k * width
            total[end - 1 - k * width] += ll
            total[end - k * width : end] += moments[:k].ravel()
            moments = moments[k:]


def _split_moments(total: np.ndarray, d: int, models: Sequence[tuple[int, Respond]]) -> list[tuple]:
    """The sums of ``_add_moments`` as likelihood, weights, sums and second moments of each model."""
    width = 1 + d + d * (d + 1) // 2
    ends = np.cumsum([1 + k * width for k, _ in models])
    out, upper = [], np.triu_indices(d)
    for (k, _), v in zip(models, np.split(total, ends[:-1]), strict=True):
        moments, second = v[1:].reshape(k, width), np.zeros((k, d, d))
        second[:, upper[0], upper[1]] = second[:, upper[1], upper[0]] = moments[:, d + 1 :]
        out.append((float(v[0]), moments[:, 0], moments[:, 1 : d + 1], second))
    return out


def _m_step(nk, sk, qk, covariance_type: str, reg: float):
    k, d = sk.shape
    n = nk.sum()
    safe = np.maximum(nk, 10 * np.finfo(float).eps)
    weights = safe / safe.sum()
    means = sk / safe[:, None]
    second = qk / safe[:, None, None]
    full = second - np.einsum("kd,ke->kde", means, means)
    full = 0.5 * (full + np.transpose(full, (0, 2, 1)))
    if covariance_type == "full":
        covs = full + reg * np.eye(d)[None, :, :]
    elif covariance_type == "tied":
        covs = (qk.sum(axis=0) - np.einsum("k,kd,ke->de", nk, means, means)) / n
        covs = 0.5 * (covs + covs.T) + reg * np.eye(d)
    elif covariance_type == "diag":
        covs = np.diagonal(full, axis1=1, axis2=2) + reg
    else:
        covs = np.diagonal(full, axis1=1, axis2=2).mean(axis=1) + reg
    return weights, means, covs


def mixture_from_labels(
    points: DataFrame, columns: Sequence[str], label: str, k: int, covariance_type: str = "full", reg_covar: float = 1e-6
) -> Mixture:
    """The mixture whose components are the given labels 0..k-1.

    Weights are label shares, means label means, covariances from each
    label's rows with divisor n_label (shaped by ``covariance_type``), plus
    ``reg_covar`` on the diagonal.  Its log-likelihood over the points is
    filled in by one more pass.
    """
    covariance_type = covariance_type_name(covariance_type)
    d = len(columns)
    by_label = (k, lambda rows, _: (_one_hot(rows[:, d].astype(np.int64), k), 0.0))
    _, nk, sk, qk = _moments_pass(points, columns, [by_label], label)[0]
    weights, means, covs = _m_step(nk, sk, qk, covariance_type, reg_covar)
    mix = Mixture(weights, means, covs, covariance_type, n=int(round(nk.sum())))
    mix.log_likelihood = mixture_log_likelihood(points, columns, mix)
    return mix


def mixture_log_likelihood(points: DataFrame, columns: Sequence[str], mix: Mixture) -> float:
    """Sum over the points of the log mixture density."""
    return _moments_pass(points, columns, [(mix.k, _posteriors(mix))])[0][0]


def _order_components(weights, means, covs, covariance_type):
    keys = [(-w, tuple(m)) for w, m in zip(weights, means)]
    order = sorted(range(len(weights)), key=lambda j: keys[j])
    if covariance_type == "tied":
        return weights[order], means[order], covs
    return weights[order], means[order], covs[order]


def dispersion_score(nk: np.ndarray, sk: np.ndarray, qk: np.ndarray) -> float:
    """Calinski-Harabasz score of hard labels from their counts, sums and second moments; 1 if undefined."""
    used = nk > 0
    k, n = int(used.sum()), nk.sum()
    explained = (sk[used] ** 2).sum(axis=1) @ (1 / nk[used])
    within = np.trace(qk, axis1=1, axis2=2).sum() - explained
    between = explained - (sk.sum(axis=0) ** 2).sum() / max(n, 1)
    return float(between / (k - 1) / (within / (n - k))) if k > 1 and within > 0 else 1.0


def _climb(mixtures: Sequence[Mixture], moments_of: Callable, reg: float, tol: float, max_iter: int) -> None:
    """EM steps of all mixtures together, until each gains less than ``tol``. ``moments_of`` makes a pass."""
    for it in range(1, max_iter + 1):
        active = [m for m in mixtures if not m.converged]
        if not active:
            break
        passed = moments_of([(m.k, _posteriors(m)) for m in active])
        for mix, (ll, *moments) in zip(active, passed, strict=True):
            mean_ll = ll / moments[0].sum()
            mix.converged = bool(mix.history) and abs(mean_ll - mix.history[-1]) < tol
            mix.history.append(mean_ll)
            mix.n_iter = it
            mix.weights, mix.means, mix.covariances = _m_step(*moments, mix.covariance_type, reg)


def fit_mixtures(
    points: DataFrame,
    columns: Sequence[str],
    settings: Sequence[tuple[int, str]],
    seed: int = 903,
    reg_covar: float = 1e-6,
    tol: float = 1e-3,
    max_iter: int = 100,
    id_col: str = "order_id",
) -> list[Mixture]:
    """Fit a mixture for each setting (components, covariance type) by EM, all in the same passes.

    ``points`` should be persisted by the caller. Mixtures of one size share the start, the clusters
    of a seeded k-means. Each stops by itself. ``dispersion`` is the Calinski-Harabasz score of the
    hard labels.
    """
    from cartlens.operators.clustering import kmeans_centers

    settings = [(k, covariance_type_name(t)) for k, t in settings]
    sizes = sorted({k for k, _ in settings})
    source, points = points, pack(points, columns).persist(StorageLevel.MEMORY_AND_DISK)
    with ThreadPoolExecutor(max_workers=START_PARALLELISM) as pool:
        starts = list(pool.map(lambda k: kmeans_centers(source, columns, k, seed, id_col=id_col, blocks=points), sizes))
    found = _moments_pass(points, columns, [(k, _nearest(c, k)) for k, c in zip(sizes, starts, strict=True)])
    start_of = {k: moments for k, (_, *moments) in zip(sizes, found, strict=True)}
    mixtures = [
        Mixture(*_m_step(*start_of[k], t, reg_covar), t, n=int(round(start_of[k][0].sum()))) for k, t in settings
    ]
    n = mixtures[0].n if mixtures else 0
    if n > LEAST_SAMPLED * SAMPLE_ROWS:
        # Most steps are taken on a sample, which leaves few for all points; those alone decide when a mixture is final.
        hashed = F.xxhash64(F.lit(seed), F.col(id_col))
        found = source.where(hashed < int(SAMPLE_ROWS / n * 2**64) - 2**63).select(hashed.alias("at"), *columns).toArrow()
        sample = read_points(found.sort_by("at").drop_columns("at").combine_chunks().to_batches()[0], len(columns))

        def sampled(models):
            total = np.zeros(sum(1 + k * (1 + sample.shape[1] * (sample.shape[1] + 3) // 2) for k, _ in models))
            _add_moments(total, sample, sample.shape[1], models)
            return _split_moments(total, sample.shape[1], models)

        _climb(mixtures, sampled, reg_covar, tol, max_iter)
        for mix in mixtures:
            mix.converged, mix.history = False, []
    _climb(mixtures, lambda models: _moments_pass(points, columns, models), reg_covar, tol, max_iter)
    for mix in mixtures:
        if not mix.converged:
            log.warning("%s mixture of %d did not converge in %d iterations", mix.covariance_type, mix.k, max_iter)
        ordered = _order_components(mix.weights, mix.means, mix.covariances, mix.covariance_type)
        mix.weights, mix.means, mix.covariances = ordered
    passed = _moments_pass(points, columns, [(m.k, _posteriors(m, hard=True)) for m in mixtures])
    for mix, (ll, *moments) in zip(mixtures, passed, strict=True):
        mix.log_likelihood, mix.dispersion = ll, dispersion_score(*moments)
    points.unpersist()
    return mixtures


def fit_mixture(
    points: DataFrame, columns: Sequence[str], k: int = 6, covariance_type: str = "full", *args, **kwargs
) -> Mixture:
    """Fit one mixture; further arguments as for ``fit_mixtures``."""
    return fit_mixtures(points, columns, [(k, covariance_type)], *args, **kwargs)[0]


def with_component(
    points: DataFrame, columns: Sequence[str], mix: Mixture, keep: Sequence[str] | None = None
) -> DataFrame:
    """The points with ``label``, the component of highest posterior, numbered from 1.

    ``keep`` names the columns to return beside it, by default all.
    """
    keep = list(points.columns if keep is None else keep)
    weights, means = mix.weights, mix.means
    chol, logdet = _factor(mix.full_covariances())
    root = np.linalg.inv(chol)

    def label(batches):
        for batch in batches:
            x = read_points(batch.select(list(columns)), len(columns))
            parts = [x[at : at + BLOCK_ROWS] for at in range(0, len(x), BLOCK_ROWS)]
            own = [_log_prob(part, weights, means, root, logdet).argmax(axis=0) + 1 for part in parts]
            found = pa.array(np.concatenate(own or [np.zeros(0)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), found], [*keep, "label"])

    schema = StructType([*(points.schema[c] for c in keep), StructField("label", IntegerType())])
    return points.mapInArrow(label, schema)


def assign(points: DataFrame, columns: Sequence[str], mix: Mixture, id_col: str = "order_id") -> DataFrame:
    """``id_col, label``: the component of highest posterior, numbered from 1."""
    return with_component(points.select(id_col, *columns), columns, mix, [id_col])
