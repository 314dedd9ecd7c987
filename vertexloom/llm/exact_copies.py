"""Exact deduplication that takes very frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.session import read_table, stash

# A text held by more than this share of all rows counts as frequent.  The
# frequent-item counters number 1 / FREQUENT_SHARE at most, which bounds every
# broadcast here.
FREQUENT_SHARE = 0.0005


def text_digest(text: str) -> Column:
    """SHA-256 of the text as it stands; null counts as the empty text."""
    return F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """The verified winner of each frequent digest: digest, winner, group_size.

    ``digests`` has the columns digest and place (what decides: the largest
    wins).  Misra-Gries counters (``freqItems``) hold every digest above
    ``FREQUENT_SHARE`` of the rows, and some others; an exact count over the
    rows of these then gives their true sizes and winners.
    """
    counters = digests.stat.freqItems(["digest"], FREQUENT_SHARE)
    frequent = counters.select(F.explode("digest_freqItems").alias("digest"))
    return (
        digests.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("place").alias("winner"), F.count("*").alias("group_size"))
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of equal texts and whether the row stays.

    Columns: the id column, keep_id (id of the row that stays: the largest in
    the group), group_size, kept and text_sha256.  Of rows that share both text
    and id, one stays.  Null ids rank below all others.  Columns other than the
    two named are not read.
    """
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), text_digest(text_col).alias("digest"))
    place = F.struct("id", F.monotonically_increasing_id().alias("row"))
    rows = stash(keyed.select("digest", place.alias("place")), "text-digests")
    winners = stash(frequent_winners(rows), "frequent-texts")
    of_frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (
        rows.join(F.broadcast(winners), "digest", "left_anti")
        .withColumn("winner", F.max("place").over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return of_frequent.unionByName(others).select(
        F.col("place.id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("winner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only one is kept.

    The row with the largest id stays; of rows that share text and id, any one.
    Losing copies of frequent texts go before the shuffle.  All columns are
    returned unchanged.
    """
    digest, row_id = text_digest(text_col), F.col(f"`{id_col}`")
    winners = stash(
        frequent_winners(docs.select(digest.alias("digest"), F.struct(row_id.alias("id")).alias("place"))),
        "frequent-texts",
    ).select("digest", F.col("winner.id").alias("winner"), F.lit(True).alias("frequent"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), digest.alias("digest"), row_id.alias("id"))
    loses = F.coalesce(F.col("frequent"), F.lit(False)) & ~F.col("id").eqNullSafe(F.col("winner"))
    best_first = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return (
        rows.join(F.broadcast(winners), "digest", "left")
        .where(~loses)
        .withColumn("nth", F.row_number().over(best_first))
        .where("nth = 1")
        .select("row.*")
    )


def document_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the largest doc_id of each stays."""
    return copy_groups(read_table(spark, folder, "documents"))
