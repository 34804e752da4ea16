"""The whole corpus pipeline on the small tables."""

import zlib
from collections import defaultdict

import numpy as np

import corpus_pipeline
from cartlens.llm.common import written


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    documents = source = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        documents = written(stage(spark, documents, small_dir), "stage")
        rows.append(documents.count())
        if name != "packing":
            assert documents.columns == source.columns
    assert rows[0] > rows[1] > rows[2] == rows[3]
    assert {"sequence_id", "offset", "length"} <= set(documents.columns)
    sequences = defaultdict(list)
    for r in documents.collect():
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["ids"]))
    for pieces in sequences.values():
        tokens = []
        for offset, ids in sorted(pieces):
            assert offset == len(tokens)
            tokens += ids
        assert 0 < len(tokens) <= 2048
