"""From raw documents to token ids for training: filter, drop near copies, redact, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the columns of
``documents``.  ``run`` writes every stage's result before the next one starts, so a lost executor costs
no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortia.llm.bpe import default_ranks, encode_texts
from cohortia.llm.jaccard import drop_near_copies
from cohortia.llm.mixing import mix_sources
from cohortia.llm.quality import keep_good
from cohortia.llm.secrets import redact_secrets
from cohortia.session import checkpoint_dir
from cohortia.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts do not."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies: five-word shingles, a Jaccard similarity of 0.80 or more."""
    return drop_near_copies(docs, size=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` brought up to date."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights, in random order."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, token_ids, n_tokens, intact)``: token ids, and whether they decode to the same text."""
    rows = docs.withColumn("digest", F.xxhash64(F.coalesce("text", F.lit(""))))
    return encode_texts(rows, default_ranks(), ["doc_id", "digest"], back=True).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), (F.xxhash64("decoded") == F.col("digest")).alias("intact"))


STAGES = [
    ("quality rules", good_texts),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("source mixture", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; results of stages go to a new folder beside the checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
