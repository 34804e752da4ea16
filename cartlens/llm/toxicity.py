"""Toxicity by multiple-instance learning: sentence scores learned from labels of whole documents.

A document is toxic if any of its sentences is. With p the score of a sentence, the document's score
is the noisy-or 1 - prod(1 - p), and p is a logistic function of the sentence's words. Training
raises the scores of those sentences that can explain the label, so the model also tells where the
offence is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, texts

# Labelled documents that the model is fitted on, at most. Scores are given to all documents.
FIT_DOCUMENTS = 8_000
FOLDS = 5

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    bias: float
    weights: dict[str, float]

    def logit(self, sentence: str) -> float:
        found = self.weights.keys() & features(sentence)
        return self.bias + sum(self.weights[w] for w in sorted(found))


def features(text: str) -> set[str]:
    """The lower-cased words of a text, and the first four letters of longer ones, for inflected forms."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:4] + "*" for w in words if len(w) > 4}


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; a text without any is one empty sentence."""
    return [m.span() for m in _SENTENCE.finditer(text)] or [(0, 0)]


def fit(labelled: list[tuple[str, int]], steps: int = 200, min_toxic: int = 3, decay: float = 3e-5) -> ToxicityModel:
    """Fit word weights to (text, label) pairs by Adam on the likelihood of the labels under the noisy-or.

    With s the sum of log(1 + exp(z)) over a document's sentences, its log-likelihood is -s for
    label 0 and log(1 - exp(-s)) for label 1. Without both labels, only the bias is set. Features
    count if ``min_toxic`` toxic documents have them, and twice the usual share of theirs is toxic.
    """
    labelled = [(text or "", int(label)) for text, label in labelled]
    positive = sum(label for _, label in labelled)
    if not 0 < positive < len(labelled):
        return ToxicityModel(3.0 if positive else -7.0, {})
    toxic: Counter = Counter()
    for text, label in labelled:
        if label:
            toxic.update(features(text))
    clean = Counter({w: 0 for w, n in toxic.items() if n >= min_toxic})
    for text, label in labelled:
        if not label:
            clean.update(features(text) & clean.keys())
    share = positive / len(labelled)
    telling = sorted(w for w, n in clean.items() if toxic[w] > 2 * share * (toxic[w] + n))
    index = {w: k for k, w in enumerate(telling)}
    rows, owner = [], []
    for i, (text, _) in enumerate(labelled):
        for a, b in sentences(text):
            rows.append([index[w] for w in features(text[a:b]) & index.keys()])
            owner.append(i)
    sizes = np.array([len(r) for r in rows])
    word = np.fromiter((k for r in rows for k in r), np.int64, int(sizes.sum()))
    sentence = np.repeat(np.arange(len(rows)), sizes)
    document, label = np.array(owner), np.array([y for _, y in labelled])

    theta = np.zeros(len(index) + 1)
    theta[-1] = -6.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[word], len(rows)) + theta[-1]
        s = np.maximum(np.bincount(document, np.logaddexp(0, z), len(label)), 1e-9)
        outer = np.where(label == 1, -1 / np.expm1(np.minimum(s, 500)), 1.0)
        g = outer[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(word, g[sentence], len(index)), g.sum()) / len(label)
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = {w: float(theta[k]) for w, k in index.items() if abs(theta[k]) > 0.05}
    return ToxicityModel(float(theta[-1]), weights)


def fit_toxicity(documents: DataFrame, labels: DataFrame, fold: Column | None = None, limit: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit on the documents with a label, ``limit`` of them at most, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic``; null labels don't count, and one toxic label of a
    repeated id does. ``fold`` is a condition on ``doc_id`` that training rows must meet.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if fold is not None:
        known = known.where(fold)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    return fit([(r["text"], r["toxic"]) for r in rows.orderBy("doc_id").select("text", "toxic").toLocalIterator()])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns ``doc_id``, ``score`` and ``offending`` for each row of ``documents``.

    ``offending`` lists the sentences (start, end, score) that are toxic on their own, score 0.5 or
    more. Only ``doc_id`` and ``text`` are read; null and empty texts are scored as one empty sentence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, offending = [], []
            for text in texts(batch.column("text")):
                spans = sentences(text)
                s = np.logaddexp(0, [model.logit(text[a:b]) for a, b in spans])
                scores.append(float(-np.expm1(-s.sum())))
                offending.append(
                    [{"start": a, "end": b, "score": float(-np.expm1(-x))} for (a, b), x in zip(spans, s, strict=True) if x >= np.log(2)]
                )
            columns = [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(offending, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "offending"])

    source = documents.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(
        score, "doc_id long, score double, offending array<struct<start long, end long, score double>>"
    )


def in_fold(doc_id: Column, fold: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of one fold in five."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(in_fold(F.col("doc_id"), 0), F.lit(False))
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without those that score 0.5 or more. All columns stay."""

    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            clean = [
                np.logaddexp(0, [model.logit(t[a:b]) for a, b in sentences(t)]).sum() < np.log(2)
                for t in texts(batch.column("text"))
            ]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
