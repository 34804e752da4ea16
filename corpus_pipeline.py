"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, secrets are masked, sources are
mixed to their target weights, and the result is packed into sequences. Each stage takes
``(spark, documents, data_dir)``; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.common import read_table, written
from cartlens.llm.credentials import redact_secrets
from cartlens.llm.mixing import mixed_documents
from cartlens.llm.packing import pack_documents, read_vocabulary
from cartlens.llm.simhash import keep_one_of_each
from cartlens.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model fitted on all labels calls toxic."""
    return drop_toxic(documents, fit_toxicity(documents, read_table(spark, data_dir, "labels")))


def remove_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash: 3-word shingles, 3 bits apart at most."""
    return keep_one_of_each(documents, shingle=3, distance=3)


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return redact_secrets(documents)


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sample and repeat documents so that each source gets its share; a repeated one has several rows."""
    return mixed_documents(documents)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048; a row for each piece of a document, with its token ids."""
    return pack_documents(documents, read_vocabulary(), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, data_dir), name.replace(" ", "_"))
    return documents
