"""Streaming jobs over arriving dump lines: quarantine, latest revisions and the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.functions.links import extract_links
from vertexloom.plans.articles import merge_latest_revisions
from vertexloom.session import work_dir
from vertexloom.sources import dump
from vertexloom.streaming.common import MergedTable, read_log, run_until_caught_up, stream_table, write_batch


def quarantine_stream(lines: DataFrame, out_dir: str, checkpoint_location: str) -> None:
    """Route arriving lines: accepted ones to ``accepted``, bad ones to ``quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = dump.parse_lines(batch).persist()
        write_batch(parsed.where("accepted").select("line"), f"{out_dir}/accepted", batch_id)
        write_batch(parsed.where(~F.col("accepted")).select("line", "fields"), f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    run_until_caught_up(lines, handle, checkpoint_location)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, f"{out_dir}/quarantine", "line string, fields int").select("line", "fields")


def stream_dump_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined dump lines after the whole table has streamed in: ``line, fields``."""
    out = work_dir(spark, "stream_dump_quarantine")
    quarantine_stream(stream_table(spark, folder, "dump_lines"), out, f"{out}/_checkpoint")
    return read_quarantine(spark, out)


REVISION_SCHEMA = "title string, page_id string, modified timestamp, line string"


def _revisions(spark: SparkSession, out_dir: str) -> MergedTable:
    return MergedTable(spark, f"{out_dir}/revisions", REVISION_SCHEMA, lambda rows: merge_latest_revisions(None, rows))


def latest_revision_stream(lines: DataFrame, out_dir: str, checkpoint_location: str) -> None:
    """Upsert the newest revision of each title into a title-keyed table.

    A late batch holding an older revision never wins, whatever the order the batches arrive in.
    """
    table = _revisions(lines.sparkSession, out_dir)
    run_until_caught_up(lines, lambda batch, batch_id: table.add(dump.latest_revisions(batch), batch_id), checkpoint_location)


def read_latest_revisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The title-keyed table: the newest revision of each title so far."""
    return _revisions(spark, out_dir).read()


def stream_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Newest revision per title after streaming the dump: ``title, page_id, modified, line``."""
    out = work_dir(spark, "stream_latest_revision")
    latest_revision_stream(stream_table(spark, folder, "dump_lines"), out, f"{out}/_checkpoint")
    return read_latest_revisions(spark, out)


ARTICLE_SCHEMA = "title string, line string, links array<string>"


def _smallest_lines(rows: DataFrame) -> DataFrame:
    kept = rows.groupBy("title").agg(F.min(F.struct("line", "links")).alias("kept"))
    return kept.select("title", "kept.line", "kept.links")


def article_links_stream(lines: DataFrame, out_dir: str, checkpoint_location: str) -> None:
    """Keep the stored link graph current as lines arrive.

    Each batch quarantines its rejected lines and upserts its articles, with their links, into a
    table keyed by title.  The article with the smallest raw line stays, so a later, smaller
    line replaces the title's links.
    """
    table = MergedTable(lines.sparkSession, f"{out_dir}/articles", ARTICLE_SCHEMA, _smallest_lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(dump.rejected_lines(batch), f"{out_dir}/quarantine", batch_id)
        kept = dump.kept_articles(batch)
        table.add(kept.select("title", "line", extract_links(F.col("body")).getField("links").alias("links")), batch_id)

    run_until_caught_up(lines, handle, checkpoint_location)


def read_link_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current edge table ``src, dst, links, dst_known`` of the stored articles."""
    kept = MergedTable(spark, f"{out_dir}/articles", ARTICLE_SCHEMA, _smallest_lines).read()
    titles = kept.select(F.col("title").alias("dst"), F.lit(True).alias("_known"))
    return (
        kept.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
        .join(titles, "dst", "left")
        .select("src", "dst", "links", F.coalesce("_known", F.lit(False)).alias("dst_known"))
    )


def stream_article_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link graph edges after streaming the whole dump: ``src, dst, links, dst_known``."""
    out = work_dir(spark, "stream_article_links")
    article_links_stream(stream_table(spark, folder, "dump_lines"), out, f"{out}/_checkpoint")
    return read_link_edges(spark, out)
