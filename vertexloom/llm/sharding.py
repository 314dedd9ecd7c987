"""Shards that each hold the whole corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.ranking import unit_hash, with_ranks
from vertexloom.session import read_table, stash

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def interleaved_shards(rows: DataFrame, source: str, shards: int, seed: int = 17) -> DataFrame:
    """Deal rows to shards so that each shard holds every source in proportion.

    Each source's rows are shuffled by a seeded hash and ranked; a row's
    fractional rank is its place in its source, from 0 to 1, turned by an
    offset of the source so that small sources do not gather in one place.
    Sorted by fractional rank, the rows are cut into ``shards`` runs whose
    lengths differ by at most one.

    Returns the columns of ``rows`` (of which none may be a map) with
    ``shard`` (int, from 0) and ``slot`` (long, the place in the shard, from 0);
    columns of those names in ``rows`` are replaced.  Rows with a null source
    form a source of their own.  Equal rows are all kept, in any order among
    themselves.  An empty table gives an empty table.
    """
    packed = rows.drop("shard", "slot").select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
        F.col(f"`{source}`").alias("source"),
    )
    shuffled = packed.withColumn("place", unit_hash(F.col("row"), seed=seed))
    ranked = with_ranks(stash(shuffled, "shard-rows"), ["source"], "place", ["row"])
    turn = unit_hash(F.col("source").cast("string"), seed=seed + 1)
    fraction = F.col("rank") / F.col("group_rows") + turn
    mixed = ranked.select("row", (fraction - F.floor(fraction)).alias("fraction"), "place")
    dealt = with_ranks(stash(mixed, "shard-order"), [], "fraction", ["place", "row"])
    shard = F.expr(f"(rank * {shards}) div group_rows")
    first = F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return (
        dealt.withColumn("shard", shard)
        .withColumn("slot", F.col("rank") - first)
        .select("row.*", F.col("shard").cast("int").alias("shard"), "slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards 0 to 39, with row counts at most one apart.

    Columns: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``rows``: shards have equally many rows), shard, slot, grown_shard (null).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(rows, "source", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
