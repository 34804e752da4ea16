"""Ranked lexical search: the best documents for each query text, exactly.

Each document's impacts on the words asked for fold into a short vector of maxima, in which several
words share a place. One matrix product then bounds the scores of a block of documents for all
queries, and only documents whose bound reaches the scores found so far are scored exactly.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, written

# Places of a document's vector of maxima.
SKETCH_WIDTH = 1024
# Documents whose bounds are found by one matrix product.
BLOCK_DOCUMENTS = 512
# Query texts of at most about this many bytes are searched for in one pass over the documents.
BATCH_BYTES = 8 << 20

# Letters, digits and all bytes beyond ASCII stay, A-Z become lower case, the rest separates words.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, in order and with repeats; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def word_weight(documents: int, holding: int) -> int:
    """The weight of a word that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impact(times, length):
    """What a word that occurs ``times`` in a document adds to its score, for each unit of weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def relative_length(words_here, documents: int, words_everywhere: int):
    """A document's length against the mean one: 100 at the mean, of which 75 are fixed."""
    return 75 + 25 * words_here * documents // words_everywhere


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes | None]]:
    """Pairs of id and UTF-8 text, a few at a time."""
    for batch in batches:
        ids, column = batch.column(0), batch.column(1).cast(pa.large_binary())
        for at in range(0, len(column), 256):
            yield from zip(ids.slice(at, 256).to_pylist(), column.slice(at, 256).to_pylist(), strict=True)


def word_statistics(documents: DataFrame, asked: Iterable[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a word, all their words, and for each word asked for the documents that hold it."""
    asked = frozenset(asked)

    def count(batches):
        held, documents_here, words_here = Counter(), 0, 0
        for _, text in _texts(batches):
            found = words(text)
            documents_here += bool(found)
            words_here += len(found)
            held.update(asked.intersection(found))
        rows = [(None, documents_here), (b"", words_here), *held.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["word", "n"]
        )

    sums = documents.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    held = {None if r["word"] is None else bytes(r["word"]): r["n"] for r in sums}
    return held.pop(None, 0), held.pop(b"", 0), held


class Queries:
    """Query texts as weights of words, ready to be matched with blocks of documents."""

    def __init__(self, texts: dict[int, Counter], documents: int, words_everywhere: int, held: dict[bytes, int]):
        self.documents, self.words_everywhere = documents, words_everywhere
        known = sorted(held)
        self.place = {word: i for i, word in enumerate(known)}
        self.sketch_place = np.array([zlib.crc32(w) % SKETCH_WIDTH for w in known], np.int64)
        weight = [word_weight(documents, held[w]) for w in known]
        self.items = list(texts)
        self.terms = []
        self.lookup = np.zeros((SKETCH_WIDTH, len(self.items)), np.float32)
        for column, item in enumerate(self.items):
            terms = [(self.place[w], times * weight[self.place[w]]) for w, times in texts[item].items() if w in held]
            self.terms.append(terms)
            for term, total in terms:
                self.lookup[self.sketch_place[term], column] += total

    def impacts(self, text: bytes | None) -> dict[int, int]:
        """Impacts of the words asked for in a document, by the word's number."""
        found = words(text)
        if not found:
            return {}
        length = relative_length(len(found), self.documents, self.words_everywhere)
        place = self.place
        return {place[w]: impact(times, length) for w, times in Counter(filter(place.__contains__, found)).items()}

    def bounds(self, block: list[dict[int, int]]) -> np.ndarray:
        """For each document of a block and each query, a score that the true one doesn't exceed."""
        row = np.repeat(np.arange(len(block)), [len(d) for d in block])
        term = np.fromiter((t for d in block for t in d), np.int64, len(row))
        value = np.fromiter((v for d in block for v in d.values()), np.float32, len(row))
        sketch = np.zeros((len(block), SKETCH_WIDTH), np.float32)
        # Written in rising order, so the largest impact of a place stays.
        rising = np.argsort(value, kind="stable")
        sketch[row[rising], self.sketch_place[term[rising]]] = value[rising]
        # The margin covers rounding in single precision.
        return (sketch @ self.lookup) * np.float32(1.0005) + 1


def _search_blocks(batches: Iterable[pa.RecordBatch], queries: Queries, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition for each query."""
    # Per query a heap of (score, -doc_id), whose first entry is the one to beat.
    heaps: list[list[tuple[int, int]]] = [[] for _ in queries.items]

    def search(ids: list[int], block: list[dict[int, int]]) -> None:
        bounds = queries.bounds(block)
        least = np.array([heap[0][0] if len(heap) == best else 1 for heap in heaps], np.float64)
        for column in np.flatnonzero((bounds >= least).any(axis=0)):
            heap, terms = heaps[column], queries.terms[column]
            possible = np.flatnonzero(bounds[:, column] >= least[column])
            for row in possible[np.argsort(-bounds[possible, column], kind="stable")]:
                if len(heap) == best and bounds[row, column] < heap[0][0]:
                    break
                impacts = block[row]
                score = sum([weight * impacts[term] for term, weight in terms if term in impacts])
                if score > 0:
                    entry = (score, -ids[row])
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)

    ids, block = [], []
    for doc_id, text in _texts(batches):
        found = queries.impacts(text)
        if found and doc_id is not None:
            ids.append(doc_id)
            block.append(found)
            if len(block) == BLOCK_DOCUMENTS:
                search(ids, block)
                ids, block = [], []
    if block:
        search(ids, block)
    rows = [(item, -doc, score) for item, heap in zip(queries.items, heaps, strict=True) for score, doc in heap]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"]
    )


def search(documents: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents for each row of ``queries``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``; other
    columns are ignored. A word's weight falls with the documents that hold it, and its impact rises
    with its occurrences and falls with the document's length; all arithmetic on scores is in
    integers, so results don't depend on the partitioning. Only scores above 0 rank, and equal
    scores rank by rising ``doc_id``. Null and empty texts match nothing. Each row of a repeated
    ``doc_id`` ranks for itself, except that rows with a null id don't rank; texts of a repeated
    ``item_id`` are searched for as one text.

    The queries are searched for in batches of bounded size, each in two passes over the documents.
    Only the best documents of each task are shuffled.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    queries = queries.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = math.ceil(size / BATCH_BYTES) or 1
    found = []
    for batch in range(batches):
        asked: dict[int, Counter] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == batch).toLocalIterator():
            asked.setdefault(row["item_id"], Counter()).update(words(row["text"].encode()))
        total, length, held = word_statistics(texts, {w for terms in asked.values() for w in terms})
        ready = documents.sparkSession.sparkContext.broadcast(Queries(asked, total, length, held))
        hits = texts.mapInArrow(
            lambda part, ready=ready: _search_blocks(part, ready.value, best), "item_id bigint, doc_id bigint, score bigint"
        )
        found.append(hits if batches == 1 else written(hits, "search"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark passage, to see where the corpus repeats it."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
