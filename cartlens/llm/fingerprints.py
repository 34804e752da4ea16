"""Additive fingerprints of texts: order-independent, and updated by adding or taking away paragraphs.

A fingerprint is the sum, over the paragraphs (lines) of a text, of vectors hashed from them:

* eight 64-bit numbers from a digest of the paragraph, summed modulo 2^64. They tell whether two
  texts hold the same paragraphs, in any order and with repeats.
* 128 small counters of the paragraph's hashed word pairs, summed modulo 2^16. Each pair adds or
  takes one from a counter, so the cosine of two sums estimates how much the texts share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, texts

LANES = 128
KEPT_WORDS = 300_000


class _WordHashes(dict):
    """Hashes of words, kept for the first words met; a hash is the same whether kept or not."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


_hashes = _WordHashes()


class Fingerprint(NamedTuple):
    exact: np.ndarray
    shared: np.ndarray

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.shared + other.shared)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.shared - other.shared)

    def text(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.shared.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, else the cosine of the counters, 0 at least."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        one, two = self.shared.view(np.int16).astype(np.float64), other.shared.view(np.int16).astype(np.float64)
        size = np.sqrt((one @ one) * (two @ two))
        return float(min(1.0, max(0.0, one @ two / size))) if size else 0.0


def fingerprint(text: str) -> Fingerprint:
    """Sum of the vectors of the text's paragraphs; an empty text is one empty paragraph."""
    digests = b"".join([hashlib.blake2b(p.encode()).digest() for p in text.split("\n")])
    exact = np.frombuffer(digests, "<u8").reshape(-1, 8).sum(axis=0, dtype=np.uint64)
    # A line break stands between paragraphs and at both ends, so no word pair spans two paragraphs.
    words = ["\n", *text.replace("\n", " \n ").split(" "), "\n"]
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]) * np.uint64(0xD6E8FEB86659FD93)
    counts = np.bincount((pairs >> np.uint64(56)).astype(np.int64), minlength=2 * LANES).reshape(LANES, 2)
    return Fingerprint(exact, (counts[:, 0] - counts[:, 1]).astype(np.uint16))


def spliced(text: str, cut: int, tail: str, own: Fingerprint) -> tuple[str, Fingerprint]:
    """The text with all after ``cut`` replaced by ``tail``, and its fingerprint from ``own``.

    Only the paragraphs that change are taken away and added.
    """
    new = text[:cut] + tail
    start = text.rfind("\n", 0, cut) + 1
    return new, own - fingerprint(text[start:]) + fingerprint(new[start:])


def in_order_with_next(documents: DataFrame, tasks: int) -> DataFrame:
    """Deal rows into ranges of ``doc_id``, sorted, each ended by a copy of the next range's first row.

    Adds ``range`` and ``guest`` (true for such copies; the last range ends with the first row of
    all). Each task can then pair every row with its successor. The driver sees the ranges' ends only.
    """
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"), "doc_id", "text")
    shares = [i / tasks for i in range(1, tasks)]
    ends = sorted(set(keyed.stat.approxQuantile("place", shares, 0.1 / tasks))) if shares else []
    splits = [-float("inf"), *(ends or [0.0]), float("inf")]
    place = F.col("place").cast("double")
    cut = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform
    keyed = cut(keyed.withColumn("at", place)).withColumn("range", F.col("range").cast("long")).drop("at")
    firsts = sorted((r["range"], r["first"]) for r in keyed.groupBy("range").agg(F.min("place").alias("first")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    bounds = documents.sparkSession.createDataFrame(before, "place long, earlier long")
    own = F.struct("range", F.lit(False).alias("guest"))
    copy = F.struct(F.col("earlier").alias("range"), F.lit(True).alias("guest"))
    dealt = keyed.join(F.broadcast(bounds), "place", "left").withColumn(
        "to", F.explode(F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    )
    return (
        dealt.select("to.range", "to.guest", "place", "doc_id", "text")
        .repartition(tasks, "range")
        .sortWithinPartitions("range", "guest", "place", "text")
    )


def fingerprint_edits(documents: DataFrame, tasks: int | None = None) -> DataFrame:
    """Fingerprint each text, and the text with its last quarter replaced by the next document's start.

    Reads ``doc_id`` and ``text`` of ``documents``; null texts count as empty. The next document is
    the one with the next larger ``doc_id`` (null ids come first, rows that repeat an id follow by
    text); after the last comes the first. The last quarter is floor(n/4) code points, and as many
    of the next text, or all of it, take their place.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            keys = zip(*(batch.column(c).to_pylist() for c in ("range", "guest", "doc_id")), strict=True)
            for (part, guest, doc_id), text in zip(keys, texts(batch.column("text")), strict=True):
                if guest and (held is None or held[0] != part):
                    continue  # a further copy, as several rows had the first id
                own = fingerprint(text)
                if held is not None and held[0] == part:
                    _, before_id, before, before_own = held
                    quarter = len(before) // 4
                    edited, changed = spliced(before, len(before) - quarter, text[:quarter], before_own)
                    rows.append(
                        {
                            "doc_id": before_id,
                            "n_chars": len(before),
                            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                            "fingerprint": before_own.text(),
                            "edited_fingerprint": changed.text(),
                            "near_edited": before_own.likeness(changed),
                            "near_next": before_own.likeness(own),
                        }
                    )
                held = None if guest else (part, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RESULT)

    if tasks is None:
        tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_order_with_next(documents, tasks).mapInArrow(compare, schema)


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
