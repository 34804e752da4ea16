"""A manifest of the corpus: one root digest over all documents, and a proof for each of them.

Each document is a leaf. The leaves of a source, by rising id, form a tree in which every three
neighbours become one node, and the roots of the sources form another such tree. A leaf's place
comes from a bitmap of the ids of its source, so no source is sorted as a whole.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, written

# What a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

ARITY = 3
# Levels of a tree that one task reduces at once, and the nodes below them.
LEVELS = 6
RUN = ARITY**LEVELS

# The word of a bitmap that stands for a null id: one before the word of the least long.
NULL_WORD = -(2**57) - 1

_NODE = "tree string, position long, digest string, nodes long"
_PATH = "tree string, position long, path string, subroot string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's columns, each ``-`` if null, else its bytes, a colon and the value.

    A keyword argument takes the place of the column of that name.
    """
    parts = []
    for name in LEAF_COLUMNS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def id_bitmaps(leaves: DataFrame) -> DataFrame:
    """The ids of each tree as a bitmap without its empty words, with the leaves before each word.

    ``bits`` marks which of a word's 64 ids occur; ``leaves`` exceeds their number where ids repeat
    or are null. ``before`` adds up blocks of 1,024 words first, then the words of a block.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("doc_id").bitwiseAND(63).cast("int"))
    words = leaves.groupBy("tree", "word").agg(
        F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("bits"), F.count(F.lit(1)).alias("leaves")
    )
    words = written(words.withColumn("block", F.shiftright("word", 10)), "id_bitmaps")

    def before(*keys: str, order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("leaves").over(earlier), F.lit(0))

    blocks = words.groupBy("tree", "block").agg(F.sum("leaves").alias("leaves"))
    blocks = blocks.select(
        "tree",
        "block",
        before("tree", order="block").alias("blocks_before"),
        F.sum("leaves").over(Window.partitionBy("tree")).alias("nodes"),
    )
    inside = words.withColumn("before", before("tree", "block", order="word"))
    return inside.join(blocks, ["tree", "block"]).select(
        "tree", "word", "bits", "leaves", (F.col("before") + F.col("blocks_before")).alias("before"), "nodes"
    )


def with_positions(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its tree and the tree's ``nodes``.

    The position is the rank of the id in the bitmap. Only in words where ids repeat or are null are
    leaves ordered, by id and then by digest.
    """
    bitmaps = written(id_bitmaps(leaves), "id_ranks")
    single = F.bit_count("bits") == F.col("leaves")
    bit = F.col("doc_id").bitwiseAND(63).cast("int")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    columns = [*leaves.columns, "nodes"]
    placed = leaves.join(bitmaps.where(single), ["tree", "word"]).select(
        *columns, (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).alias("position")
    )
    crowded = bitmaps.where(~single)
    if crowded.isEmpty():
        return placed
    order = F.row_number().over(Window.partitionBy("tree", "word").orderBy("doc_id", "digest"))
    ordered = leaves.join(crowded, ["tree", "word"]).select(*columns, (F.col("before") + order - 1).alias("position"))
    return placed.unionByName(ordered)


def _levels(digests: list[str], nodes: int) -> list[list[str]]:
    """A run of neighbouring nodes and the levels above it, up to the run's own node."""
    levels = [digests]
    # In a tree larger than one run, even a run of one node rises through all levels.
    while len(levels) <= LEVELS if nodes > RUN else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _slots(table: pa.Table) -> tuple[list[str], list[int]]:
    """The digests of a run by slot, and the slot of each row."""
    slots = [position % RUN for position in table["position"].to_pylist()]
    digests = [""] * len(slots)
    for slot, digest in zip(slots, table["digest"].to_pylist(), strict=True):
        digests[slot] = digest
    return digests, slots


def _path(levels: list[list[str]], slot: int, above: str) -> str:
    """The siblings from a slot to the root: for each level those before, a colon and those after."""
    steps = []
    for level in levels[:-1]:
        start = slot - slot % ARITY
        steps.append("".join(level[start:slot]) + ":" + "".join(level[slot + 1 : start + ARITY]))
        slot //= ARITY
    return " ".join([*steps, above] if above else steps)


def fold(digest: str, path: str) -> str:
    """The root that a leaf's digest leads to along a path of siblings."""
    for step in path.split():
        before, after = step.split(":")
        digest = _hash(before + digest + after)
    return digest


def _reduce_run(key: tuple, table: pa.Table) -> pa.Table:
    nodes = table["nodes"][0].as_py()
    top = _levels(_slots(table)[0], nodes)[-1][0]
    row = {"tree": key[0].as_py(), "position": key[1].as_py(), "digest": top, "nodes": -(-nodes // RUN)}
    return pa.Table.from_pylist([row])


def _run() -> Column:
    return F.floor(F.col("position") / RUN).cast("long").alias("run")


def tree_layers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, and above them every sixth level of their trees, up to one node for each tree."""
    layers = [leaves]
    while (layers[-1].agg(F.max("nodes")).first()[0] or 1) > 1 or len(layers) == 1:
        below = layers[-1].select("tree", "position", "digest", "nodes")
        layers.append(written(below.groupBy("tree", _run()).applyInArrow(_reduce_run, _NODE), "tree_layer"))
    return layers


def _paths_of_run(run: pa.Table, above: pa.Table) -> pa.Table:
    digests, slots = _slots(run)
    levels = _levels(digests, run["nodes"][0].as_py())
    upper, subroot = above["path"][0].as_py(), above["subroot"][0]
    return pa.table(
        {
            "tree": run["tree"],
            "position": run["position"],
            "path": pa.array([_path(levels, slot, upper) for slot in slots], pa.string()),
            "subroot": pa.repeat(subroot, len(slots)),
        }
    )


def _down(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of the lowest of ``layers``, from those of the tops of their trees."""
    for layer in reversed(layers):
        nodes = layer.select("tree", "position", "digest", "nodes")
        groups = nodes.groupBy("tree", _run()).cogroup(paths.groupBy("tree", "position"))
        paths = written(groups.applyInArrow(_paths_of_run, _PATH), "tree_paths")
    return paths


def _in_order(subroots: DataFrame) -> DataFrame:
    """Roots of the trees as the leaves of one tree, ordered by name."""
    sorted_roots = written(subroots.orderBy("tree").withColumn("id", F.monotonically_increasing_id()), "tree_roots")
    part = F.shiftright("id", 33).alias("part")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_roots.groupBy(part).count().select(
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    numbered = sorted_roots.withColumn("part", part).join(parts, "part")
    position = F.col("before") + F.col("id").bitwiseAND(2**33 - 1)
    total = subroots.count()
    return numbered.select(
        F.lit("").alias("tree"), position.alias("position"), "digest", F.lit(total).cast("long").alias("nodes"),
        F.col("tree").alias("name"),
    )


def _prove_run(run: pa.Table, above: pa.Table) -> pa.Table:
    paths = _paths_of_run(run, above)["path"].to_pylist()
    proofs = [_hash(path.replace(" ", "").replace(":", "")) for path in paths]
    seen = zip(run["digest"].to_pylist(), run["seen"].to_pylist(), paths, strict=True)
    return pa.table(
        {
            "doc_id": run["doc_id"],
            "leaf": run["digest"],
            "subroot": pa.repeat(above["subroot"][0], len(paths)),
            "proof_sha256": pa.array(proofs, pa.string()),
            "folded_root": pa.array([fold(now or leaf, path) for leaf, now, path in seen], pa.string()),
        }
    )


def verify_documents(documents: DataFrame, text_now: Column | None = None) -> DataFrame:
    """The manifest of ``documents``, and whether each of them still leads to its root.

    Returns for each row ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (digest of all siblings on the way up), ``folded_root`` (where the text as it
    is now leads to) and ``verified``. ``text_now`` is the current text, by default the text itself.

    Any column may be null, and a null source is one more source, before the others. Rows of equal
    id in a source are leaves of their own, ordered by digest; null ids come first. Other columns
    are ignored, and an empty table has no rows. A task holds at most 729 leaves of a tree at once.
    """
    digest = leaf_digest()
    now = digest if text_now is None else leaf_digest(text=text_now)
    leaves = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.coalesce(F.shiftright(F.col("doc_id").cast("long"), 6), F.lit(NULL_WORD)).alias("word"),
        digest.alias("digest"),
        now.alias("seen"),
    )
    leaves = written(leaves, "leaves")
    leaves = written(with_positions(leaves).drop("word"), "placed_leaves")

    layers = tree_layers(leaves)
    sources = written(_in_order(layers[-1].select("tree", "digest")), "sources")
    upper = tree_layers(sources)
    top = upper[-1].first()
    root = top["digest"] if top else None
    start = upper[-1].select("tree", "position", F.lit("").alias("path"), F.lit("").alias("subroot"))
    by_source = _down(upper[:-1], start).join(sources.select("position", "name", "digest"), "position")
    paths = by_source.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot")
    )
    paths = _down(layers[1:-1], paths)
    proved = leaves.groupBy("tree", _run()).cogroup(paths.groupBy("tree", "position")).applyInArrow(
        _prove_run, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )


def verify_after_joining_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, checked against a copy in which half of them lost their line breaks."""
    joined = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(joined, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verify_documents(read_table(spark, data_dir, "documents"), text)
