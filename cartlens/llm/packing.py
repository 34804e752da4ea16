"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut into full windows and a remainder. The histogram of piece lengths, in small
units, decides the packing: all combinations of up to three lengths that fill a window are listed,
and non-negative least squares finds how often to repeat each so that they use up the histogram.
The repeats are rounded, and what is left is packed greedily, longest pieces first.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import numbered, read_table, texts, written

# The byte-level split of texts before merging, as the vocabulary's tokenizer has it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
UNITS = 128


def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the text of a ``tokenizers`` JSON file.

    In such a vocabulary ids follow the order of merges, so they serve as merge ranks. Strings of
    added tokens in a text become those tokens.
    """
    parsed = json.loads(vocabulary)
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in added}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(documents: DataFrame, vocabulary: str, window: int, end_id: int, with_ids: bool) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut them at every ``window`` tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            rows: list[tuple] = []
            ids = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")), strict=True):
                tokens = np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                for start in range(0, len(tokens), window):
                    piece = tokens[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)))
                    if with_ids:
                        ids.append(piece.astype(np.int32))
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    schema = ", ".join(f"{n} long" for n in names) + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """x >= 0 that minimizes |a x - b|, by an active set: free the most useful column, solve, drop negatives."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=0) <= tolerance:
            break
        free[gain.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (solved <= 0)
            if not low.any():
                x = solved
                break
            step = np.min(x[low] / np.maximum(x[low] - solved[low], 1e-300))
            x = x + step * (solved - x)
            free &= x > 1e-15
            x[~free] = 0
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and their repeats that use each of ``counts[length]`` pieces exactly once.

    Lengths are in units, and ``len(counts) - 1`` of them fill a sequence.
    """
    full = len(counts) - 1
    counts = counts.astype(np.int64).copy()
    shapes = [(full,)] + [(a, full - a) for a in range(1, full // 2 + 1)]
    shapes += [(a, b, full - a - b) for a in range(1, full // 3 + 1) for b in range(a, (full - a) // 2 + 1)]
    shapes = [s for s in shapes if all(counts[k] for k in s)]
    plan = []
    if shapes:
        a = np.zeros((full + 1, len(shapes)))
        for j, shape in enumerate(shapes):
            np.add.at(a[:, j], list(shape), 1)
        repeats = non_negative_least_squares(a, counts / counts.sum()) * counts.sum()
        for j in np.argsort(-repeats):
            uses = {int(k): int(a[k, j]) for k in np.flatnonzero(a[:, j])}
            n = min(round(repeats[j]), *(int(counts[k]) // m for k, m in uses.items()))
            if n > 0:
                plan.append((uses, n))
                for k, m in uses.items():
                    counts[k] -= n * m
    while counts.any():
        room, uses = full, {}
        for k in range(full, 0, -1):
            if m := min(room // k, int(counts[k])):
                uses[k] = m
                room -= k * m
        n = min(int(counts[k]) // m for k, m in uses.items())
        plan.append((uses, n))
        for k, m in uses.items():
            counts[k] -= n * m
    return plan


def pack_documents(
    documents: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Place the tokens of all ``documents`` (``doc_id``, ``text``) in sequences of ``window`` tokens at most.

    ``vocabulary`` is the text of a tokenizer's JSON file. Returns a row for each piece: its document,
    ``start`` and ``length`` in the document's tokens, the CRC-32 of its ids, ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there; with ``with_ids`` also the ids themselves. A null or empty
    text is just the end token. Repeated rows are packed as often as they occur. Only the counts of
    piece lengths reach the driver.
    """
    unit = -(-window // UNITS)
    cut = token_pieces(documents, vocabulary, window, end_id, with_ids).withColumn("piece", F.monotonically_increasing_id())
    whole = written(cut, "pieces")
    pieces = whole.drop("ids").withColumn("units", F.ceil(F.col("length") / unit).cast("int"))
    counts = np.zeros(window // unit + 1, dtype=np.int64)
    for row in pieces.groupBy("units").count().collect():
        counts[min(row["units"], len(counts) - 1)] = row["count"]
    used, places, sequence = np.zeros_like(counts), [], 0
    for uses, n in plan_sequences(counts):
        for k, m in uses.items():
            places.append((k, int(used[k]), int(used[k]) + n * m, m, sequence))
            used[k] += n * m
        sequence += n
    plan = documents.sparkSession.createDataFrame(
        places, "units int, from_rank long, to_rank long, per_sequence long, first_sequence long"
    )
    order = [F.xxhash64("doc_id", "start", "ids_crc32"), F.col("doc_id"), F.col("start")]
    before = Window.partitionBy("sequence_id").orderBy("units", "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        numbered(pieces, "units", order, "rank")
        .join(F.broadcast(plan), "units")
        .where("rank >= from_rank AND rank < to_rank")
        .withColumn("sequence_id", F.expr("first_sequence + (rank - from_rank) div per_sequence"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .drop("units", "rank", "from_rank", "to_rank", "per_sequence", "first_sequence")
    )
    # The ids only move once, to their piece's place.
    return (placed.join(whole.select("piece", "ids"), "piece") if with_ids else placed).drop("piece")


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of a local folder, by default the one that TOKENIZER_DIR names; the driver reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def digest_ids(packed: DataFrame) -> DataFrame:
    """Replace the ``ids`` of packed pieces by their CRC-32, as column ``ids_crc32``."""
    kept = [c for c in packed.columns if c not in ("ids", "ids_crc32")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            tokens, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            digests = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.select(kept).append_column("ids_crc32", pa.array(digests, pa.int64()))

    schema = packed.select(*kept, F.lit(0).cast("long").alias("ids_crc32")).schema
    return packed.select(*kept, "ids").mapInArrow(digest, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens; the digests are those of the packed ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary(), with_ids=True)
    return digest_ids(packed).select([c for c in packed.columns if c != "ids"])
