"""Packing, mixing and sharding: exact round trips, balances and held targets."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import mixing, packing, sharding

TEXTS = ["", None, "Hello  world \n it's 1234 — é", "x" * 3000, "word " * 2500, "a <|endoftext|> b", *("some words here " * n for n in range(1, 90))]


def test_packed_pieces_rebuild_every_document(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (0, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, units string")
    packed = packing.pack_documents(documents, packing.read_vocabulary(), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in list(enumerate(TEXTS))[1:]:
        ids = [t for _, part in sorted(pieces[i]) for t in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert len(pieces[0]) == 2 and len(pieces[None]) == 1
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert packing.pack_documents(documents.limit(0), packing.read_vocabulary()).count() == 0


def test_reported_digests_are_those_of_the_packed_ids(spark, small_dir, monkeypatch):
    pack = packing.pack_documents

    def changed(*args, **options):
        return pack(*args, **options).withColumn("ids", F.transform("ids", lambda i: i + 1))

    expected = {
        (r["doc_id"], r["start"], zlib.crc32((np.array(r["ids"]) + 1).astype("<u4").tobytes()))
        for r in pack(spark.read.parquet(f"{small_dir}/documents.parquet"), packing.read_vocabulary(), with_ids=True).collect()
    }
    monkeypatch.setattr(packing, "pack_documents", changed)
    found = packing.packed_documents(spark, small_dir).collect()
    assert {(r["doc_id"], r["start"], r["ids_crc32"]) for r in found} == expected


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_each_piece_once_and_pad_little(seed):
    rng = np.random.default_rng(seed)
    counts = np.r_[0, rng.integers(0, 400, 128)] if seed else np.r_[np.zeros(100, int), 500, np.zeros(28, int)]
    used, sequences = np.zeros(129, int), 0
    for uses, n in packing.plan_sequences(counts):
        assert n > 0 and sum(k * m for k, m in uses.items()) <= 128
        sequences += n
        for k, m in uses.items():
            used[k] += n * m
    assert (used == counts).all()
    if seed:
        # No packing has fewer sequences than the total length needs, or than there are pieces above half a window.
        assert sequences <= 1.04 * max((counts * np.arange(129)).sum() / 128, counts[65:].sum())


def test_least_squares_meets_its_optimality_conditions():
    rng = np.random.default_rng(0)
    a, b = rng.random((20, 40)), rng.normal(size=20)
    x = packing.non_negative_least_squares(a, b)
    gradient = a.T @ (a @ x - b)
    assert (x >= 0).all() and (gradient > -1e-7).all() and np.abs(gradient[x > 0]).max(initial=0) < 1e-7


def test_targets_share_by_weight_and_stop_at_twice_the_size():
    assert mixing.targets([100, 100, 100], [1.0, 1.0, 1.0]) == [150.0] * 3
    assert mixing.targets([10, 100, 100], [5.0, 2.0, 1.0]) == pytest.approx([20, 590 / 3, 295 / 3])
    assert mixing.targets([10, 1000, 1000], [5.0, 2.0, 1.0])[0] == 20
    assert mixing.targets([0, 0], [5.0, 2.0]) == [0.0, 0.0] and mixing.targets([], []) == []


def test_mix_is_near_its_targets_and_repeats(spark):
    rng = np.random.default_rng(4)
    rows = [(i, f"s{int(i**0.5) % 5}" if i % 9 else None, "w " * int(rng.pareto(1.2) * 20), 1, 2) for i in range(3000)]
    rows += [(5000, "big", "w " * 40_000, 1, 2), *((5001 + i, "big", "w w", 1, 2) for i in range(2000)), (None, "big", None, 1, 2)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, named int")
    mixed = mixing.mix_sources(documents).collect()
    taken, target, words = Counter(), {}, {}
    for r in mixed:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]], words[r["source"]] = r["target"], r["source_size"]
    assert len(mixed) == len(rows)
    for source in target:
        assert abs(taken[source] - target[source]) <= 0.03 * words[source] or source == "big"
    again = mixing.mix_sources(documents.repartition(5)).collect()
    assert {(r["doc_id"], r["copies"]) for r in mixed} == {(r["doc_id"], r["copies"]) for r in again}
    repeated = mixing.mixed_documents(documents)
    assert repeated.columns == documents.columns and repeated.count() == sum(r["copies"] for r in mixed)
    assert {r["size"] for r in repeated.collect()} == {1}
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_shards_are_exact_and_hold_every_row(spark):
    rows = [(i % 50 if i % 3 else None, None if i % 7 == 0 else "t", 1) for i in range(1003)]
    table = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(7)
    found = sharding.shuffle_into_shards(table, 10).collect()
    assert Counter((r["doc_id"], r["text"], r["rank"]) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(table.limit(0), 10).count() == 0
    assert sharding.shuffle_into_shards(table.limit(3), 10).count() == 3


def test_whole_documents_are_sharded(spark, small_dir, monkeypatch):
    shuffle, seen = sharding.shuffle_into_shards, []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, n: seen.append(rows.columns) or shuffle(rows, n))
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = sharding.shard_documents(spark, small_dir).collect()
    assert seen == [documents.columns]
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in documents.collect()]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((i, len(t) + 16, zlib.crc32(t)) for i, t in texts)


def test_counts_follow_the_hypergeometric_law():
    draws = np.array([sharding.communication_matrix([30, 70], 2, seed) for seed in range(2000)])
    assert (draws.sum(axis=2) == [30, 70]).all() and (draws.sum(axis=1) == 50).all()
    assert abs(draws[:, 0, 0].mean() - 15) < 0.3 and abs(draws[:, 0, 0].var() - 30 * 0.25 * 70 / 99) < 0.6
    rng = np.random.default_rng(0)
    large = [sharding.draw_hypergeometric(rng, 3 * 10**9, 10**9, 10_000) for _ in range(1500)]
    assert abs(np.mean(large) - 7500) < 5 and abs(np.var(large) / 1875 - 1) < 0.15


def test_equal_rows_spread_like_any_others(spark):
    table = spark.createDataFrame([(i if i >= 1000 else -1,) for i in range(4000)], "doc_id long").repartition(4)
    found = sharding.shuffle_into_shards(table, 40).where("doc_id = -1").groupBy("shard").count().collect()
    counts = np.array([r["count"] for r in found])
    # By chance, each of the 40 shards gets 25 of the equal rows, give or take about 4.
    assert len(counts) == 40 and counts.sum() == 1000
    assert ((counts - 25) ** 2).mean() < 2 * 25
