"""Prepare a corpus for training: five stages over the documents table.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the same
columns; the last returns packed pieces of them. ``run`` writes every stage's result to the
session's shared folder and reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.credentials import mask_secrets
from millrace.llm.exact_dedup import drop_copies
from millrace.llm.jobs import TOKENIZER, read_corpus, vocabulary
from millrace.llm.near_dedup import drop_near_copies
from millrace.llm.packing import pack_documents
from millrace.llm.quality import keep_good
from millrace.sources.storage import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_corpus(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, A-Z in either case."""
    return drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles that agree to 80 percent."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials in their texts masked and lengths to match."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: pieces of documents with their token ids."""
    return pack_documents(docs, vocabulary(TOKENIZER))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs, folder = read_corpus(spark, sf_dir), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
