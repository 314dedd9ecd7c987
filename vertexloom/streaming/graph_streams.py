"""Streaming jobs over arriving graph-file lines and link arcs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.plans.link_graph import utc_date
from vertexloom.session import work_dir
from vertexloom.sources import graph_file as gf
from vertexloom.streaming.common import BATCH, MergedTable, read_log, remove_folder, run_until_caught_up, stream_table, write_batch


def graph_edges_stream(lines: DataFrame, out_dir: str, checkpoint_location: str) -> None:
    """Load arriving graph-file lines: per batch, edge counts, declared ids and rejected lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = gf.classify_lines(batch).persist()
        edges = (
            records.where(F.col("kind") == "edge")
            .groupBy(F.col("id").alias("src"), "dst", F.col("value").alias("weight"))
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        write_batch(edges, f"{out_dir}/edges", batch_id)
        write_batch(records.where(F.col("id").isNotNull()).select("id").distinct(), f"{out_dir}/vertices", batch_id)
        write_batch(records.where(F.col("kind") == "rejected").select("line", "bad_value"), f"{out_dir}/quarantine", batch_id)
        records.unpersist()

    run_until_caught_up(lines, handle, checkpoint_location)


def read_graph_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Edge table ``src, dst, weight, copies, dst_declared`` as of all lines read."""
    edges = read_log(spark, f"{out_dir}/edges", "src string, dst string, weight bigint, copies bigint")
    declared = (
        read_log(spark, f"{out_dir}/vertices", "id string")
        .select(F.col("id").alias("dst"))
        .distinct()
        .withColumn("_declared", F.lit(True))
    )
    return (
        edges.groupBy("src", "dst", "weight")
        .agg(F.sum("copies").alias("copies"))
        .join(declared, "dst", "left")
        .select("src", "dst", "weight", "copies", F.coalesce("_declared", F.lit(False)).alias("dst_declared"))
    )


def stream_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table after streaming the whole graph file."""
    out = work_dir(spark, "stream_graph_edges")
    graph_edges_stream(stream_table(spark, folder, "graph_lines"), out, f"{out}/_checkpoint")
    return read_graph_edges(spark, out)


DAILY_SCHEMA = "dst_id bigint, day date, links bigint"
LATENESS_DAYS = 60


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dst_id", "day").agg(F.sum("links").alias("links"))


def _open_days(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.parquet(f"{out_dir}/open/{BATCH}={batch_id}").where("open").drop("open")


def daily_in_links_stream(arcs: DataFrame, out_dir: str, checkpoint_location: str, *, lateness_days: int = LATENESS_DAYS) -> None:
    """Count arcs per target and UTC day; every arc counts once, however late it is.

    Days up to ``lateness_days`` before the newest ``seen_at`` are open: their counts are the stream's state, which
    each batch reads and writes anew, so it holds that many days and no more.  Counts of days that close, and
    of arcs that arrive for a closed day, are added to the stored counts by the batch that brings them.
    """
    stored, written = MergedTable(arcs.sparkSession, f"{out_dir}/closed", DAILY_SCHEMA, _summed), []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where("dst_id is not null").groupBy("dst_id", utc_date(F.col("seen_at")).alias("day")).agg(F.count("*").alias("links"))
        before = _open_days(spark, out_dir, batch_id - 1)
        newest = [rows.agg(F.max("day")).first()[0] for rows in (before, batch.select(utc_date(F.col("seen_at")).alias("day")))]
        first_open = F.date_sub(F.lit(max(filter(None, newest), default=None)).cast("date"), lateness_days)
        days = _summed(before.unionByName(new)).withColumn("open", F.coalesce(F.col("day") >= first_open, F.lit(False)))
        write_batch(days, f"{out_dir}/open", batch_id)
        stored.add(spark.read.parquet(f"{out_dir}/open/{BATCH}={batch_id}").where("not open").drop("open"), batch_id)
        written.append(batch_id)
        if len(written) > 2:  # a replay of this batch needs the one before
            remove_folder(spark, f"{out_dir}/open/{BATCH}={written.pop(0)}")

    run_until_caught_up(arcs, handle, checkpoint_location)


def read_daily_in_links(spark: SparkSession, out_dir: str) -> DataFrame:
    """Links per target and day so far: the stored counts and those of open days."""
    stored = MergedTable(spark, f"{out_dir}/closed", DAILY_SCHEMA, _summed)
    return _summed(stored.read().unionByName(_open_days(spark, out_dir, stored.last_batch())))


def stream_daily_in_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links per target and day after streaming all arcs: ``dst_id, day, links``."""
    out = work_dir(spark, "stream_daily_in_links")
    daily_in_links_stream(stream_table(spark, folder, "link_arcs"), out, f"{out}/_checkpoint")
    return read_daily_in_links(spark, out)
