"""Near-duplicate texts by SimHash: fingerprints that differ in few bits, compared bit by bit for 64 at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, texts, unused, whole_groups, written
from cartlens.llm.components import connected_components

# Fingerprints of one bucket that one task compares; larger buckets are split into pairs of parts.
BUCKET_PART = 2048
# Word pairs (a fingerprint against 64 others) that are compared at once.
SLICE = 1 << 18
ALL = np.uint64(2**64 - 1)


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed number; 0 without words.

    Words are runs of other characters than ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle. A bit is 1 if more than half of the hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_rows(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``simhash`` (long) for each row of ``documents``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t, shingle) for t in texts(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "simhash"])

    source = documents.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(rows, "doc_id long, simhash long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows: row j holds bit j of all values, 64 values to a word."""
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)
    padded = np.zeros((-len(values) % 64 + len(values), 64), dtype=np.uint8)
    padded[: len(values)] = bits
    return np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view("<u8")


def near_pairs(values: np.ndarray, ends: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows i < j < ends[i] whose values differ in ``distance`` bits at most, slice by slice.

    Each value meets 64 others at once. Carry-save counters, a few words of bits, hold the 64
    distances so far and start so high that they overflow just beyond ``distance``. Every eight
    planes, the words in which all distances have overflowed are abandoned.
    """
    planes, n = bit_planes(values), len(values)
    digits = max(1, distance.bit_length())
    start = 2**digits - 1 - distance
    first = (np.arange(n) + 1) // 64
    words = np.maximum((ends - 1) // 64 - first + 1, 0)
    words[ends - 1 <= np.arange(n)] = 0
    upto = np.cumsum(words)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + SLICE)))
        rows = np.repeat(np.arange(at, stop), words[at:stop])
        before = np.repeat(upto[at:stop] - words[at:stop], words[at:stop])
        word = first[rows] + np.arange(len(rows)) + (upto[at - 1] if at else 0) - before
        low = np.maximum(rows + 1 - word * 64, 0).astype(np.uint64)
        high = np.minimum(ends[rows] - word * 64, 64).astype(np.uint64)
        over = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))
        counters = [np.full(len(rows), ALL if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
        for j in range(64):
            own = np.where(values[rows] >> np.uint64(j) & np.uint64(1), ALL, np.uint64(0))
            carry = planes[j][word] ^ own
            for counter in counters:
                full = counter & carry
                counter ^= carry
                carry = full
            over |= carry
            if j % 8 == 7:
                alive = over != ALL
                rows, word, over = rows[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
                if not len(rows):
                    break
        if len(rows):
            k, bit = np.nonzero(np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64))
            yield rows[k], word[k] * 64 + bit
        at = stop


def merge(least: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Join the components of each pair, where ``least`` names every row's component by its least row."""
    while True:
        a, b = least[one], least[two]
        if np.array_equal(a, b):
            return least
        low = np.minimum(a, b)
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        while not np.array_equal(up := least[least], least):
            least = up


def _band_keys(value: Column, distance: int) -> Column:
    """Bucket keys of a fingerprint: for each choice of two of its ``distance`` + 2 bands, their bits.

    Two values at most ``distance`` bits apart agree on two bands at least, so they share a bucket.
    """
    cuts = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    bands = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit(2 ** (b - a) - 1)) for a, b in zip(cuts, cuts[1:])]
    pairs = combinations(range(len(bands)), 2)
    return F.array(*(F.xxhash64(F.lit(i), bands[a], bands[b]) for i, (a, b) in enumerate(pairs)))


def simhash_links(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links between fingerprints that differ in ``distance`` bits at most.

    ``values`` has columns ``node`` (long) and ``simhash`` (long), each value once. Returns columns
    ``one`` and ``two``: not all near pairs, but enough to connect each bucket's near fingerprints.
    A bucket with many fingerprints is split into parts, and each pair of parts is a task's work.
    """
    keyed = written(values.select("node", "simhash", F.explode(_band_keys(F.col("simhash"), distance)).alias("bucket")), "buckets")
    large = keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_PART)
    large = large.select("bucket", F.ceil(F.col("count") / (BUCKET_PART // 2)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("simhash", F.lit("part")), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    pairs = F.transform(others, lambda p: F.xxhash64("bucket", F.least(p, "part"), F.greatest(p, "part")))
    dealt = (
        keyed.join(large, "bucket", "left")
        .withColumn("part", part)
        .withColumn("bucket", F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(pairs)))
        .select("bucket", "node", "simhash")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, node, value = (table.column(c).to_numpy() for c in ("bucket", "node", "simhash"))
            ends = np.searchsorted(bucket, bucket, side="right")
            least = np.arange(len(node))
            for one, two in near_pairs(np.ascontiguousarray(value).view(np.uint64), ends, distance):
                least = merge(least, one, two)
            moved = least != np.arange(len(node))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[least[moved]])], ["one", "two"])

    return dealt.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(links, "one long, two long")


def simhash_components(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``simhash`` and ``component_id`` for each row of ``documents``.

    Texts link if their fingerprints differ in ``distance`` bits at most; the component is the least
    ``doc_id`` reachable. Null and empty texts have fingerprint 0 and link like any other. Equal
    fingerprints are compared as one. Rows without ``doc_id`` get a component only if another row
    links to them by an equal fingerprint.
    """
    marked = written(simhash_rows(documents, shingle), "simhash")
    values = marked.where("doc_id IS NOT NULL").groupBy("simhash").agg(F.min("doc_id").alias("node"))
    values = written(values, "fingerprints")
    roots = connected_components(simhash_links(values, distance))
    named = values.join(roots, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near copies: the one whose ``doc_id`` is least.

    All columns stay. Of rows that repeat a ``doc_id`` one stays; rows without one all stay.
    """
    number, = unused(documents, "number")
    found = simhash_components(documents, shingle, distance)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return kept.withColumn(number, first).where((F.col(number) == 1) | F.col("doc_id").isNull()).drop(number)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and group of near copies of every document."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
