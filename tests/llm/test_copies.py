"""Fingerprints, SimHash groups, vector joins and components against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from cartlens.llm import fingerprints, simhash, vector_join
from cartlens.llm.components import connected_components


def groups(nodes, linked):
    """Least node of each component, by plain search over all pairs."""
    near = defaultdict(list)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                near[a].append(b)
                near[b].append(a)
    out = {}
    for node in sorted(nodes):
        stack = [node]
        while stack:
            if (x := stack.pop()) not in out:
                out[x] = node
                stack += near[x]
    return out


def test_components_of_paths_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (3, 2), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(" ".join(g).encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"W{i}é" for i in range(300)]
    texts = ["", None, "one", "one two", "ONE\ttwo\n", "a b c"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([40, 200, 400]))]
        for _ in range(6):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, simhash int")
    found = {r["doc_id"]: r for r in simhash.simhash_components(documents).collect()}
    value = {i: plain_simhash(t or "") for i, t in rows}
    assert {i: r["simhash"] % 2**64 for i, r in found.items()} == value
    assert {i: r["component_id"] for i, r in found.items()} == groups(list(value), lambda a, b: (value[a] ^ value[b]).bit_count() <= 3)
    kept = simhash.keep_one_of_each(documents.union(documents.limit(3)))
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})
    assert simhash.simhash_components(documents.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_near_pairs_equal_brute_force(distance):
    rng = np.random.default_rng(distance)
    values = rng.integers(0, 2**63, 20, dtype=np.uint64)[rng.integers(0, 20, 300)]
    for _ in range(5):
        values ^= np.where(rng.random(300) < 0.6, np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64), np.uint64(0))
    ends = np.repeat([130, 131, 300], [130, 1, 169])
    found = {(int(i), int(j)) for one, two in simhash.near_pairs(values, ends, distance) for i, j in zip(one, two)}
    near = {(i, j) for i in range(300) for j in range(i + 1, ends[i]) if int(values[i] ^ values[j]).bit_count() <= distance}
    assert found == near


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 8)
    values = [(i, (1 << i % 30) | (1 << 40 + i // 30)) for i in range(90)]
    links = simhash.simhash_links(spark.createDataFrame(values, "node long, simhash long"), 3)
    found = dict(connected_components(links).collect())
    value = dict(values)
    assert {i: found.get(i, i) for i in value} == groups(list(value), lambda a, b: (value[a] ^ value[b]).bit_count() <= 3)


def test_fingerprints_add_up_and_follow_edits(spark):
    one, two = fingerprints.fingerprint("a b\n\nc d e"), fingerprints.fingerprint("c d e\na b\n")
    assert one.text() == two.text() != fingerprints.fingerprint("a b\nc d e").text()
    assert (one - fingerprints.fingerprint("a b")).text() == fingerprints.fingerprint("\nc d e").text()
    texts = {5: "é b c\nd e f " * 30, 1: None, 9: "short", 7: "x y z\n" * 3, 3: "é b c\nd e f " * 29 + "end"}
    rows = spark.createDataFrame([(i, t, "c") for i, t in texts.items()], "doc_id long, text string, place string")
    for tasks in (1, 2, 7):
        found = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(rows, tasks).collect()}
        assert found.keys() == texts.keys()
        order = sorted(texts)
        for i, j in zip(order, order[1:] + order[:1]):
            own, after = texts[i] or "", texts[j] or ""
            quarter = len(own) // 4
            edited = own[: len(own) - quarter] + after[:quarter]
            assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert found[i]["fingerprint"] == fingerprints.fingerprint(own).text()
            assert found[i]["edited_fingerprint"] == fingerprints.fingerprint(edited).text()
            assert 0 <= found[i]["near_next"] <= 1
        assert found[3]["near_next"] > 0.9 and found[1]["near_edited"] == 1.0
    assert fingerprints.fingerprint_edits(rows.limit(0), 4).count() == 0
    same = spark.createDataFrame([(None, "a"), (None, "a"), (2, "a")], "doc_id long, text string")
    assert [r["near_next"] for r in fingerprints.fingerprint_edits(same, 2).collect()] == [1.0] * 3


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_BITS", 5)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4])).astype(np.float32).tolist() for i in range(700)]
    vectors += [vectors[3], vectors[3], [0.0] * 16, None, [], [1.0, None], [float("nan")] * 16, [float("inf")] * 16, vectors[5][:8]]
    label = [None if i == 11 else i % 3 for i in range(len(vectors))]
    label[700] = label[701] = label[3]
    rows = [(i, v, y, "clash") for i, (v, y) in enumerate(zip(vectors, label, strict=True))]
    found = {r["vec_id"]: r for r in vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")).collect()}
    sound = {i: np.array(v, dtype=float) for i, v, y, _ in rows if y is not None and v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        x, y = sound.get(a), sound.get(b)
        if x is None or y is None or label[a] != label[b] or len(x) != len(y):
            return False
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    nodes = list(range(len(rows)))
    assert {i: r["component_id"] for i, r in found.items()} == groups(nodes, linked)
    assert all(found[i]["n_links"] == sum(linked(i, j) for j in nodes if j != i) for i in nodes[::7] + nodes[-12:])
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_join.near_vectors(empty).count() == 0
