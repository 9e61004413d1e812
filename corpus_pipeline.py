"""Prepare a corpus for training: filter, remove near copies and repeated passages, mix, encode.

Every stage takes ``(spark, docs, root)`` and returns a table, which is stored before the next stage reads
it. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_texts
from tidemark.llm.mixture import mixed_texts
from tidemark.llm.near_duplicates import link_near_duplicates
from tidemark.llm.quality import clean_documents
from tidemark.llm.repeated_passages import remove_repeated
from tidemark.session import ensure_checkpoint_dir


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``chosen``."""
    chosen = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rules and aren't mostly boilerplate of their source, without such lines."""
    return clean_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every group of linked near copies, once if its row is repeated."""
    chosen = _only(docs, link_near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    return chosen.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that repeat earlier text."""
    return remove_repeated(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix takes them."""
    return mixed_texts(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every text in the mix."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_target_weights),
    ("byte pairs", encode_documents),
]


# Texts are long: batches limited by rows alone take many times this from every core, in Spark and in Python.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in batches of about ``BATCH_BYTES``; the session's own setting is put back afterwards."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``, storing each result in the shared folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with _small_batches(spark):
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, root).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
