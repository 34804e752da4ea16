"""Log-likelihood of whole documents under a recurrent language model and under word frequencies.

Word counts and the network both come from all training documents. Frequent words are its vocabulary; other words are grouped by their last
letter, and have the share of their group that their count gives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, texts, written
from cartlens.llm.gru import CLASS_SIZE, GruModel, fit_gru, log_likelihoods
from cartlens.session import run_dir

# Times that the tasks' weights are averaged, words that a task should have between two of them, and
# words that it learns from at once.
ROUNDS, TASK_WORDS, BLOCK = 8, 400_000, 2_000_000
# Words that the network reads at least: a smaller corpus is read several times, at most so often.
LEAST_READ, MOST_TIMES = 2_000_000, 100
# Words of the network's own vocabulary by default, and words whose counts every task knows; others are joined.
MODEL_WORDS, COMMON_WORDS = 2_048, 150_000
ENDINGS = 32
FOLDS, HELD_OUT = 5, 1
END = b""


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, and an end mark."""
    return [*text.encode().lower().split(), END]


def _ending(word: bytes) -> int:
    return word[-1] % ENDINGS if word else 0


class Vocabulary(NamedTuple):
    """Common words by falling count; the first ``own_words`` are the network's. Logarithms are to base 10."""

    own_words: int
    index: dict[bytes, int]
    log_counts: np.ndarray
    endings: np.ndarray
    ending_logs: np.ndarray

    def codes(self, words: list[bytes]) -> np.ndarray:
        """Network codes of the words: their own, or that of their ending."""
        return self.split(words)[0]

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Codes of the words, the numbers of the common ones, and the other words."""
        found = np.fromiter((self.index.get(w, -1) for w in words), np.int64, len(words))
        rare = np.flatnonzero(found < 0)
        others = [words[i] for i in rare]
        endings = self.endings[found] if len(self.endings) else np.zeros(len(found), np.int64)
        endings[rare] = [_ending(w) for w in others]
        own = (found >= 0) & (found < self.own_words)
        return np.where(own, found, self.own_words + endings), found[found >= 0], others


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def count_words(documents: DataFrame) -> DataFrame:
    """Columns ``word`` and ``n`` over all texts; the end mark is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter = Counter()
            for text in texts(batch.column("text")):
                n.update(tokens(text))
            words = pa.array(list(n), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(list(n.values()), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, own_words: int = MODEL_WORDS, limit: int = COMMON_WORDS) -> Vocabulary:
    """The most frequent words, ``limit`` at most, and the totals of the groups of words outside the network."""
    level = F.floor(F.log2("n") * 8)
    common, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        common += row["count"]
        if common > limit:
            break
        least = row["level"]
    chosen = counts.where(level >= least if least is not None else F.lit(False)).collect()
    chosen = sorted(((r["word"].encode(), r["n"]) for r in chosen), key=lambda r: (-r[1], r[0]))
    letter = F.conv(F.right(F.hex(F.right("word", F.lit(1))), F.lit(2)), 16, 10).cast("int") % ENDINGS
    totals = np.full(ENDINGS, 0.5)
    for ending, total in counts.groupBy(F.coalesce(letter, F.lit(0))).agg(F.sum(F.col("n") + F.lit(0.5))).collect():
        totals[ending] += total
    for word, n in chosen[:own_words]:
        totals[_ending(word)] -= n + 0.5
    return Vocabulary(
        own_words,
        {w: i for i, (w, _) in enumerate(chosen)},
        np.log10(np.array([n + 0.5 for _, n in chosen])),
        np.array([_ending(w) for w, _ in chosen], dtype=np.int64),
        np.log10(np.maximum(totals, 0.5)),
    )


def encoded_texts(documents: DataFrame, vocabulary: Vocabulary, times: int) -> DataFrame:
    """Each text's ``codes`` for the network, ``times`` over, in rounds that follow each other from a random one."""
    words = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(5)
        for batch in batches:
            codes = pa.array([words.value.codes(tokens(t)) for t in texts(batch.column("text"))], pa.list_(pa.int32()))
            first = rng.integers(0, ROUNDS, len(codes))
            for again in range(times):
                rounds = pa.array((first + again) % ROUNDS, pa.int32())
                yield pa.RecordBatch.from_arrays([codes, rounds], ["codes", "round"])

    return documents.select("text").mapInArrow(encode, "codes array<int>, round int")


def fit_model(documents: DataFrame, vocabulary: Vocabulary, n_words: int) -> GruModel:
    """Fit the network on all ``documents``, which have ``n_words`` words and ends.

    Tasks learn from whole documents, and their weights are averaged after each of ``ROUNDS``. Each
    round has its own share of the documents. Only the averaged weights reach the driver.
    """
    spark = documents.sparkSession
    model = GruModel.new(-(-vocabulary.own_words // CLASS_SIZE) * CLASS_SIZE, ENDINGS)
    if not n_words:
        return model
    times = min(MOST_TIMES, -(-LEAST_READ // n_words))
    path = run_dir(spark, "codes")
    coded = encoded_texts(documents, vocabulary, times)
    coded.write.partitionBy("round").parquet(path)
    encoded = spark.read.schema(coded.schema).parquet(path)
    sizes = {name: weights.size for name, weights in model.p.items()}
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)
        progress = (number / ROUNDS, (number + 1) / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, progress=progress) -> Iterator[pa.RecordBatch]:
            start = shared.value
            own = GruModel(start.n_words, start.n_other, {k: v.copy() for k, v in start.p.items()})
            held, size, learned = [], 0, 0
            for batch in batches:
                for codes in batch.column("codes"):
                    held.append(codes.values.to_numpy().astype(np.int64))
                    size += len(held[-1])
                    if size >= BLOCK:
                        fit_gru(own, held, progress=progress)
                        held, size, learned = [], 0, learned + size
            if held:
                fit_gru(own, held, progress=progress)
            if learned + size:
                parts = np.array_split(np.concatenate([v.ravel() for v in own.p.values()]), 64)
                columns = [pa.array(range(64), pa.int32()), pa.array([learned + size] * 64, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.list_(pa.float32()))], ["part", "n", "weights"])

        def average(rows: pa.Table) -> pa.Table:
            weights = np.stack([w.values.to_numpy() for w in rows.column("weights")])
            mean = np.average(weights, axis=0, weights=rows.column("n").to_numpy()).astype(np.float32)
            return pa.table({"part": rows.column("part")[:1], "weights": pa.array([mean], pa.list_(pa.float32()))})

        tasks = max(1, times * n_words // (ROUNDS * TASK_WORDS))
        learned = encoded.where(F.col("round") == number).select("codes").coalesce(tasks)
        learned = learned.mapInArrow(learn, "part int, n long, weights array<float>")
        rows = learned.groupBy("part").applyInArrow(average, "part int, weights array<float>").collect()
        if rows:
            flat = np.concatenate([np.array(r["weights"], np.float32) for r in sorted(rows, key=lambda r: r["part"])])
            split = np.split(flat, np.cumsum(list(sizes.values()))[:-1])
            weights = {k: w.reshape(model.p[k].shape) for k, w in zip(sizes, split, strict=True)}
            model = GruModel(model.n_words, model.n_other, weights)
    return model


def score_documents(documents: DataFrame, training: DataFrame, own_words: int = MODEL_WORDS) -> DataFrame:
    """Score each row of ``documents`` by what ``training`` holds; both have ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and ``score`` (log10
    probability by the network). Null and empty texts have the end only. An empty training table
    leaves an untrained network, and all words unknown.

    ``own_words`` is how many frequent words the network tells apart, a multiple of its class size.
    Rarer ones are grouped by their last letter and share the group's probability by their counts.

    A task scores common words by itself; only its rare words are joined with their counts.
    """
    counts = written(count_words(training), "word_counts")
    n_train, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    vocabulary = build_vocabulary(counts, own_words)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, fit_model(training, vocabulary, n_train)))
    names = ["row", "doc_id", "n_tokens", "n_known", "model_part", "base_part", "word", "times"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for batch in batches:
            codes, sizes, known, base, fixed, rare = [], [], [], [], [], []
            rows = batch.column("row").to_pylist()
            for row, text in zip(rows, texts(batch.column("text")), strict=True):
                own, common, others = vocabulary.split(tokens(text))
                logs = vocabulary.log_counts[common]
                codes.append(own.astype(np.int32))
                sizes.append(len(own))
                known.append(len(common))
                base.append(logs.sum())
                # Words outside the network have their group's share, n + 0.5 of the group's total.
                fixed.append(logs[common >= own_words].sum() - vocabulary.ending_logs[own[own >= own_words] - own_words].sum())
                rare += [(row, w, n) for w, n in Counter(others).items()]
            modelled = log_likelihoods(model, codes) / np.log(10) + np.array(fixed)
            n, m = len(rows), len(rare)
            rare_rows, rare_words, times = zip(*rare, strict=True) if rare else ((), (), ())
            # A document's own row has a word that no text can hold, so that the join passes it on.
            words = pa.array([*(f" {r}".encode() for r in rows), *rare_words], pa.binary()).cast(pa.string())
            numbers = [pa.array([*x, *[0] * m], pa.int64()) for x in (sizes, known)]
            parts = [pa.array(np.r_[x, np.zeros(m)]) for x in (modelled, np.array(base, dtype=np.float64))]
            ids = pa.concat_arrays([batch.column("doc_id"), pa.nulls(m, pa.int64())])
            columns = [pa.array([*rows, *rare_rows], pa.int64()), ids, *numbers, *parts, words, pa.array([*[0] * n, *times], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    parts = source.mapInArrow(
        score,
        "row long, doc_id long, n_tokens long, n_known long, model_part double, base_part double, word string, times long",
    )
    seen = F.coalesce("n", F.lit(0))
    rare_log = F.sum(F.col("times") * F.log10(seen + F.lit(0.5)))
    size = float(np.log10(n_train + 0.5 * (n_types + 1)))
    return (
        parts.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.lit(n_train).cast("long").alias("train_tokens"),
            (F.sum("base_part") + rare_log - F.sum("n_tokens") * F.lit(size)).alias("base_score"),
            (F.sum("model_part") + rare_log).alias("score"),
        )
        .drop("row")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods of all documents; one fold in five is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_documents(documents, documents.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])
