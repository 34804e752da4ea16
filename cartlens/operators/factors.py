"""Latent shopper factors: factor analysis, PCA and choosing their size.

The rows matter only through their first and second moments, which one Spark
pass computes (per fold when asked): every Arrow batch sums its rows and
their cross products, and a grouped sum adds the batches.  The models are
then fitted on the d x d moment matrices on the driver; their size depends
on the number of features, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL = 1e-12
LOG_2PI = float(np.log(2.0 * np.pi))


@dataclass
class Moments:
    n: float
    total: np.ndarray
    cross: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.n

    def covariance(self, ddof: int = 0) -> np.ndarray:
        m = self.mean
        cov = (self.cross - self.n * np.outer(m, m)) / (self.n - ddof)
        return 0.5 * (cov + cov.T)

    def second_moment_about(self, center: np.ndarray) -> np.ndarray:
        m = self.mean
        s = self.cross / self.n - np.outer(center, m) - np.outer(m, center) + np.outer(center, center)
        return 0.5 * (s + s.T)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.total - other.total, self.cross - other.cross)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.total + other.total, self.cross + other.cross)


def moments(df: DataFrame, columns: Sequence[str], group: str | None = None) -> dict:
    """Row count, column sums and cross products, per value of ``group`` (or ``None``)."""
    cols = list(columns)
    d = len(cols)
    size = 1 + d + d * d

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys = pdf[group].to_numpy() if group else np.zeros(len(pdf), dtype=np.int64)
            x_all = pdf[cols].to_numpy(dtype=np.float64)
            for key in np.unique(keys):
                x = x_all[keys == key]
                vec = np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
                acc[int(key)] = acc.get(int(key), 0.0) + vec
        for key, vec in acc.items():
            yield pd.DataFrame({"g": np.full(size, key, dtype=np.int64), "pos": np.arange(size, dtype=np.int32), "value": vec})

    select = cols + ([group] if group else [])
    rows = (
        df.select(*select)
        .mapInPandas(partial, "g long, pos int, value double")
        .groupBy("g", "pos")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    vecs: dict = {}
    for r in rows:
        vecs.setdefault(r["g"], np.zeros(size))[r["pos"]] = r["value"]
    out = {}
    for key, vec in vecs.items():
        out[key if group else None] = Moments(vec[0], vec[1 : 1 + d], vec[1 + d :].reshape(d, d))
    return out


@dataclass
class FactorModel:
    loadings: np.ndarray  # factors x features
    noise: np.ndarray  # features
    log_likelihood: float
    n_iter: int

    def covariance(self) -> np.ndarray:
        return self.loadings.T @ self.loadings + np.diag(self.noise)


def fit_factor_analysis(cov: np.ndarray, n: float, k: int, tol: float = 0.01, max_iter: int = 1000) -> FactorModel:
    """Maximum-likelihood factor analysis of a covariance matrix, from unit noise.

    For given noise ``psi`` the best loadings follow from the top ``k``
    eigenpairs of ``psi^-1/2 S psi^-1/2``; the noise that fits them is the
    rest of each variance, 1e-12 at least. Repeating the two steps climbs
    slowly, so every other pair of steps is extrapolated along its course in
    log noise, and kept if the likelihood is higher for it. It stops when ten
    such rounds together gain less than a thousandth of ``tol``. Features without
    variance are left out and get zero loadings.
    """
    d = cov.shape[0]
    var = np.diag(cov).copy()
    live = var > SMALL
    loadings = np.zeros((k, d))
    noise = np.maximum(var, SMALL)
    if k == 0 or not live.any():
        ll = -0.5 * n * (d * LOG_2PI + np.sum(np.log(noise)) + d)
        return FactorModel(loadings, noise, float(ll), 0)
    s = cov[np.ix_(live, live)]
    v = var[live]
    m = len(v)
    kk = min(k, m)

    def fit(psi: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood and loadings for this noise, and the noise that fits the loadings."""
        root = np.sqrt(psi)
        vals, vecs = np.linalg.eigh(s / np.outer(root, root))
        top, rest = np.maximum(vals[::-1][:kk], 1.0), vals[::-1][kk:]
        lost = (vals[::-1][:kk] / top).sum() + rest.sum()
        w = np.sqrt(top - 1.0)[:, None] * vecs[:, ::-1][:, :kk].T * root
        ll = -0.5 * n * (m * LOG_2PI + np.log(top).sum() + lost + np.log(psi).sum())
        return float(ll), w, np.maximum(v - (w**2).sum(axis=0), SMALL)

    psi = np.ones(m)
    ll, w, after = fit(psi)
    reached = [ll]
    for it in range(1, max_iter + 1):
        _, _, second = fit(after)
        first_move = np.log(after / psi)
        bend = np.log(second / after) - first_move
        far = max(1.0, float(np.linalg.norm(first_move) / max(np.linalg.norm(bend), 1e-300)))
        ahead = np.exp(np.clip(np.log(psi) + 2 * far * first_move + far**2 * bend, np.log(SMALL), np.log(v)))
        best = max(((fit(p), p) for p in (second, ahead)), key=lambda found: found[0][0])
        (ll, w, after), psi = best
        reached.append(ll)
        if len(reached) > 10 and ll - reached[-11] < tol / 1000:
            break
    loadings[:kk, live] = w
    noise[live] = psi
    # Make each factor's largest absolute loading positive.
    for f in range(k):
        j = np.argmax(np.abs(loadings[f]))
        if loadings[f, j] < 0:
            loadings[f] = -loadings[f]
    return FactorModel(loadings, noise, float(ll), it)


@dataclass
class PCAModel:
    components: np.ndarray  # components x features
    explained_variance: np.ndarray

    @property
    def explained_variance_ratio(self) -> np.ndarray:
        total = self.explained_variance.sum()
        return self.explained_variance / total if total > 0 else np.zeros_like(self.explained_variance)


def fit_pca(cov: np.ndarray) -> PCAModel:
    """Unit eigenvectors of a covariance matrix by decreasing eigenvalue, largest coefficient positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.maximum(vals[order], 0.0), vecs[:, order].T
    for c in range(len(vecs)):
        j = np.argmax(np.abs(vecs[c]))
        if vecs[c, j] < 0:
            vecs[c] = -vecs[c]
    return PCAModel(vecs, vals)


def ppca_covariance(cov: np.ndarray, q: int, floor: float = SMALL) -> np.ndarray:
    """Covariance of probabilistic PCA with ``q`` components; noise is the mean of the rest, floored."""
    d = cov.shape[0]
    if q == 0:
        return np.diag(np.maximum(np.diag(cov), floor))
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    noise = max(vals[q:].mean() if q < d else 0.0, floor)
    u = vecs[:, :q]
    return u @ np.diag(np.maximum(vals[:q] - noise, 0.0)) @ u.T + noise * np.eye(d)


def gaussian_score(model_cov: np.ndarray, second_moment: np.ndarray) -> float:
    """Mean log-likelihood per row of data with this second moment about the model mean."""
    d = model_cov.shape[0]
    sign, logdet = np.linalg.slogdet(model_cov)
    return float(-0.5 * (d * LOG_2PI + logdet + np.trace(np.linalg.solve(model_cov, second_moment))))


def factor_table(spark, model: FactorModel, names: Sequence[str], features: Sequence[str]) -> DataFrame:
    rows = [(name, *map(float, model.loadings[i])) for i, name in enumerate(names)]
    schema = "factor string, " + ", ".join(f"{f} double" for f in features)
    return spark.createDataFrame(rows, schema)


def refine_factors(cov: np.ndarray, model: FactorModel, floor: float = 1e-8, max_iter: int = 2_000) -> FactorModel:
    """Bring a factor model of a covariance matrix to its maximum of likelihood.

    For given noise the best loadings are known, so only the noise is searched, by a quasi-Newton
    method on its logarithm. Noise stays above ``floor``, where it would vanish.
    """
    k = len(model.loadings)

    def look(x):
        """Twice the negative log-likelihood of a row, but for a constant, its slope, and the loadings."""
        root = np.exp(x / 2)
        value, vector = np.linalg.eigh(cov / np.outer(root, root))
        explained = np.zeros(len(x), bool)
        explained[-k:] = value[-k:] > 1
        rest = np.where(explained, 1.0, value)
        loss = x.sum() + np.log(value[explained]).sum() + rest.sum()
        loadings = (np.sqrt(np.maximum(value[-k:] - 1, 0)) * vector[:, -k:] * root[:, None]).T[::-1]
        return loss, 1 - vector**2 @ rest, loadings

    least = np.log(floor)
    x = np.maximum(np.log(model.noise), least)
    loss, slope, loadings = look(x)
    curve, steps = np.eye(len(x)), 0
    for steps in range(1, max_iter + 1):
        free = (x > least) | (slope < 0)
        move = np.where(free, -curve @ np.where(free, slope, 0), 0)
        if np.abs(slope[free]).max(initial=0) < 1e-9:
            break
        if move @ slope >= 0:
            curve, move = np.eye(len(x)), np.where(free, -slope, 0)
        size = min(1.0, 2 / np.abs(move).max())
        while size > 1e-12:
            new = np.maximum(x + size * move, least)
            new_loss, new_slope, new_loadings = look(new)
            if new_loss <= loss + 1e-4 * slope @ (new - x):
                break
            size /= 2
        else:
            break
        s, y = new - x, new_slope - slope
        if s @ y > 1e-14:
            left = np.eye(len(x)) - np.outer(s, y) / (s @ y)
            curve = left @ curve @ left.T + np.outer(s, s) / (s @ y)
        x, loss, slope, loadings = new, new_loss, new_slope, new_loadings
    # The same signs as before: a factor keeps the direction that it has in the given model.
    sign = np.sign((loadings * model.loadings).sum(axis=1))
    return FactorModel(loadings * np.where(sign == 0, 1, sign)[:, None], np.exp(x), model.log_likelihood, model.n_iter + steps)


def factor_scores(df: DataFrame, model: FactorModel, names: Sequence[str], features: Sequence[str], key: str) -> DataFrame:
    """Each row's factors: their posterior means given its standardized ``features``.

    A feature without loadings adds nothing.
    """
    scaled = model.loadings / model.noise
    weights = np.linalg.solve(np.eye(len(names)) + scaled @ model.loadings.T, scaled)
    return df.select(
        key,
        *(sum((F.col(f) * float(w) for f, w in zip(features, row, strict=True)), F.lit(0.0)).alias(name)
          for name, row in zip(names, weights, strict=True)),
    )


def long_loadings(factors: DataFrame, features: Sequence[str]) -> DataFrame:
    """``factor, feature, loading`` from the wide factor table."""
    return factors.unpivot(["factor"], list(features), "feature", "loading")


def pca_table(spark, model: PCAModel, features: Sequence[str]) -> DataFrame:
    ratio = model.explained_variance_ratio
    rows = [
        (c + 1, float(model.explained_variance[c]), float(ratio[c]), *map(float, model.components[c]))
        for c in range(len(model.components))
    ]
    schema = "component int, explained_variance double, explained_variance_ratio double, " + ", ".join(
        f"{f} double" for f in features
    )
    return spark.createDataFrame(rows, schema)


def select_dimensions(fold_moments: dict, fa_counts: Sequence[int], pca_counts: Sequence[int], tol=0.01, max_iter=1000):
    """Mean held-out log-likelihood per model and component count, averaged over folds.

    For each fold the other folds' moments give the training covariance; the
    held-out fold is scored by its second moment about the training mean.
    """
    folds = sorted(fold_moments)
    total = None
    for f in folds:
        total = fold_moments[f] if total is None else total + fold_moments[f]
    results = {}
    for f in folds:
        test = fold_moments[f]
        train = total - test
        cov = train.covariance()
        s = test.second_moment_about(train.mean)
        for q in pca_counts:
            results.setdefault(("pca", q), []).append(gaussian_score(ppca_covariance(cov, q), s))
        for q in fa_counts:
            model = fit_factor_analysis(cov, train.n, q, tol, max_iter)
            results.setdefault(("fa", q), []).append(gaussian_score(model.covariance(), s))
    return {key: float(np.mean(vals)) for key, vals in results.items()}
