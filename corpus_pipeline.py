"""From raw documents to packed training sequences, in stages that each write a table.

``run(spark, folder)`` takes the tables ``documents`` and ``labels`` of a folder.  Each stage reads
what the one before it kept, so a stage can be repeated alone after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.exact_copies import drop_copies
from vertexloom.llm.near_copies import drop_near_copies
from vertexloom.llm.packing import pack, token_pieces
from vertexloom.llm.quality import THRESHOLD, quality_score
from vertexloom.llm.secret_scan import redact_secrets
from vertexloom.llm.word_tokens import share_tokenizer
from vertexloom.session import read_table, stash, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text the quality ranking, learned from all labels, rejects."""
    score = quality_score(docs, read_table(spark, folder, "labels"))
    return docs.where(score >= THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    return drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document and mask the secrets in its text."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in pieces, with each piece's sequence and place in it."""
    # Workers that earlier stages used hold little more memory.
    shared = share_tokenizer(spark, "word_bpe_49k.json", most_words=150_000)
    pieces = token_pieces(docs, shared, batch_bytes=1 << 21)
    return pack(stash(pieces, "token-pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
