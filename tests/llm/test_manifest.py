"""The corpus manifest against a plain tree over all leaves."""

import hashlib
import random

from pyspark.sql import functions as F

from cartlens.llm import manifest

SCHEMA = "text string, doc_id long, n_chars int, lang string, source string, digest int, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """The root of a list of digests and each one's siblings, as (before, after) for each level."""
    where, paths = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for i, at in enumerate(where):
            run = digests[at - at % 3 : at - at % 3 + 3]
            paths[i].append(("".join(run[: at % 3]), "".join(run[at % 3 + 1 :])))
        where = [at // 3 for at in where]
        digests = [sha("".join(digests[i : i + 3])) for i in range(0, len(digests), 3)]
    return digests[0], paths


def plain_manifest(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = [(r["doc_id"] is not None, r["doc_id"] or 0, leaf(r), r) for r in rows if r["source"] == s]
        trees[s] = sorted(own, key=lambda t: t[:3])
    tops = {s: climb([t[2] for t in own]) for s, own in trees.items()}
    root, upper = climb([tops[s][0] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        for (_, _, digest, row), path in zip(trees[s], tops[s][1]):
            path = path + above
            now = digest
            if row["text"] is not None:
                now = leaf(row | {"text": row["text"].replace("!", "")})
            for before, after in path:
                now = sha(before + now + after)
            out.append((row["doc_id"], digest, tops[s][0], root, sha("".join(b + a for b, a in path)), now, now == root))
    return sorted(out, key=str)


def check(spark, rows):
    df = spark.createDataFrame([(r["text"], r["doc_id"], r["n_chars"], r["lang"], r["source"], 1, "x") for r in rows], SCHEMA)
    found = manifest.verify_documents(df.repartition(3), F.replace("text", F.lit("!"), F.lit("")))
    assert sorted(map(tuple, found.collect()), key=str) == plain_manifest(rows)


def row(doc_id, source, text="a", lang="en", n_chars=1):
    return {"doc_id": doc_id, "source": source, "text": text, "lang": lang, "n_chars": n_chars}


def test_equals_a_plain_tree(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-500, 6_000), 2_400) + [2**63 - 1, -(2**63), 2**40]
    sources = ["web"] * 6 + ["é", "z", "", None]
    rows = [row(i, rng.choice(sources), f"t{i}" + "!" * (i % 2), rng.choice(["en", None]), i % 9 or None) for i in ids]
    rows += [row(10**6, "lone"), row(10**6 + 1, "empty", ""), row(10**6 + 2, "null", None)]
    check(spark, rows)


def test_repeated_and_null_ids(spark):
    rows = [row(5, "a"), row(5, "a"), row(5, "a", "b!"), row(6, "a"), row(None, "a"), row(None, "a", "c"), row(5, None)]
    check(spark, rows)


def test_single_document_and_empty_table(spark):
    check(spark, [row(1, "a", "x!")])
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_documents(empty).collect() == []


def test_levels_of_a_run(monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "RUN", 3)
    levels = manifest._levels(["a", "b"], 9)
    assert levels == [["a", "b"], [sha("ab")]]
    assert manifest._levels(["a"], 9) == [["a"], [sha("a")]]
    assert manifest._levels(["a"], 1) == [["a"]]
