"""Streaming jobs: several micro-batches, a restart from the checkpoint, and
the final tables compared with the batch queries over the same rows."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vertexloom.plans import articles, graph_files, link_graph
from vertexloom.streaming import dump_streams, graph_streams
from vertexloom.streaming.common import MergedTable, stream_table


def split_table(src_folder: str, name: str, dest: str, parts: int, order_by: list | None = None) -> list[str]:
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    if order_by:
        table = table.sort_by(order_by)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/{name}-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(small, scratch, name, parts=4, order_by=None):
    """Write the table as part files; return (folder with a first half, function adding the rest)."""
    import os
    import shutil

    all_parts = f"{scratch}/all"
    live = f"{scratch}/live"
    os.makedirs(all_parts)
    os.makedirs(live)
    paths = split_table(small, name, all_parts, parts, order_by)
    shutil.copy(f"{small}/{name}.parquet", f"{scratch}/schema_{name}.parquet")
    for p in paths[: parts // 2]:
        shutil.copy(p, live)

    def add_rest():
        for p in paths[parts // 2 :]:
            shutil.copy(p, live)

    return live, add_rest


def stream(spark, folder, name, scratch):
    schema = spark.read.parquet(f"{scratch}/schema_{name}.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}-*.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_dump_streams_with_restart(spark, small, scratch):
    live, add_rest = staged(small, scratch, "dump_lines")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for _ in range(2):
        lines = stream(spark, live, "dump_lines", scratch)
        dump_streams.quarantine_stream(lines, f"{out}/q", f"{ckpt}/q")
        dump_streams.latest_revision_stream(lines, f"{out}/r", f"{ckpt}/r")
        dump_streams.article_links_stream(lines, f"{out}/l", f"{ckpt}/l")
        add_rest()
    q = dump_streams.read_quarantine(spark, f"{out}/q").collect()
    expected = articles.dump_rejected_lines(spark, small).collect()
    assert Counter((r.line, r.fields) for r in q) == Counter((r.line, r.fields) for r in expected)
    assert spark.read.parquet(f"{out}/q/quarantine").select("batch").distinct().count() > 1
    got = {tuple(r) for r in dump_streams.read_latest_revisions(spark, f"{out}/r").collect()}
    assert got == {tuple(r) for r in articles.article_latest_revision(spark, small).collect()}
    got = {tuple(r) for r in dump_streams.read_link_edges(spark, f"{out}/l").collect()}
    assert got == {tuple(r) for r in articles.article_graph_build(spark, small).collect()}


def test_graph_and_arc_streams_with_restart(spark, small, scratch):
    live, add_rest = staged(small, scratch, "graph_lines")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for _ in range(2):
        graph_streams.graph_edges_stream(stream(spark, live, "graph_lines", scratch), f"{out}/g", f"{ckpt}/g")
        add_rest()
    got = {tuple(r) for r in graph_streams.read_graph_edges(spark, f"{out}/g").collect()}
    assert got == {tuple(r) for r in graph_files.graph_file_edges(spark, small).collect()}

    import os

    arcs_dir = f"{scratch}/arcs"
    os.makedirs(arcs_dir)
    # The newest arcs come first, so most others are later than the bound.
    arcs_live, add_arcs = staged(small, arcs_dir, "link_arcs", parts=6, order_by=[("seen_at", "descending")])
    for _ in range(2):
        graph_streams.daily_in_links_stream(stream(spark, arcs_live, "link_arcs", arcs_dir), f"{out}/d", f"{ckpt}/d")
        add_arcs()
    got = {tuple(r) for r in graph_streams.read_daily_in_links(spark, f"{out}/d").collect()}
    arcs = link_graph.arcs(spark, small)
    expected = (
        arcs.where(F.col("dst_id").isNotNull())
        .groupBy("dst_id", link_graph.utc_date(F.col("seen_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("links"))
    )
    assert got == {tuple(r) for r in expected.collect()}


def test_registered_stream_queries_equal_batch_queries(spark, small):
    assert stream_table(spark, small, "link_arcs").isStreaming
    arcs = link_graph.arcs(spark, small).where("dst_id is not null")
    daily = arcs.groupBy("dst_id", link_graph.utc_date(F.col("seen_at")).alias("day")).count()
    for streamed, batch in [
        (dump_streams.stream_dump_quarantine, articles.dump_rejected_lines(spark, small)),
        (dump_streams.stream_latest_revision, articles.article_latest_revision(spark, small)),
        (dump_streams.stream_article_links, articles.article_graph_build(spark, small)),
        (graph_streams.stream_graph_edges, graph_files.graph_file_edges(spark, small)),
        (graph_streams.stream_daily_in_links, daily),
    ]:
        assert Counter(map(tuple, streamed(spark, small).collect())) == Counter(map(tuple, batch.collect()))


def test_merged_table_replays_and_stays_short(spark, scratch):
    table = MergedTable(spark, f"{scratch}/t", "k int, n bigint", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read().count() == 0
    for batch in range(7):
        rows = spark.createDataFrame([(batch % 3, 1), (9, 1)], "k int, n bigint")
        table.add(rows, batch)
        if batch % 2:
            table = MergedTable(spark, f"{scratch}/t", table.schema, table.merge)  # a restart that runs the batch again
            table.add(rows, batch)
    assert {r.k: r.n for r in table.read().collect()} == {0: 3, 1: 2, 2: 2, 9: 7}
    assert [len(MergedTable.runs(n)) for n in (0, 1, 7, 8, 1000)] == [0, 1, 3, 1, 6]


def test_late_arcs_are_added_to_stored_counts(spark, scratch):
    """Made-up arcs, one file a batch and a restart after each: late ones count however late they are."""
    import os
    import shutil
    from datetime import datetime, timezone

    def utc(*args):
        return datetime(*args, tzinfo=timezone.utc)

    schema = "src_id bigint, dst_id bigint, weight bigint, anchor string, seen_at timestamp"
    live = f"{scratch}/live"
    os.makedirs(live)
    batches = [
        [(1, 2, 1, "a", utc(2011, 1, 1, 12)), (1, 2, 1, "a", utc(2011, 1, 1, 12))],
        [(1, 2, 1, "a", utc(2011, 3, 1)), (1, 3, 1, "b", utc(2011, 3, 2)), (1, None, 1, "b", utc(2011, 3, 9))],
        [(1, 3, 1, "late", utc(2011, 2, 20, 5)), (1, 4, 1, "a year late", utc(2010, 1, 1)), (1, 2, 1, "closed", utc(2011, 1, 1))],
        [(1, None, 1, "nothing to count", utc(2011, 3, 3))],
        [(1, 4, 1, "late again", utc(2010, 1, 1, 23))],
    ]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
        part = [f for f in os.listdir(f"{scratch}/tmp{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/tmp{i}/{part}", f"{live}/link_arcs-{i:02d}.parquet")
        source = spark.readStream.schema(schema).option("pathGlobFilter", "link_arcs-*.parquet").parquet(live)
        graph_streams.daily_in_links_stream(source, out, ckpt)
    got = {(r.dst_id, str(r.day)): r.links for r in graph_streams.read_daily_in_links(spark, out).collect()}
    assert got == {(2, "2011-01-01"): 3, (2, "2011-03-01"): 1, (3, "2011-03-02"): 1, (3, "2011-02-20"): 1, (4, "2010-01-01"): 2}
    state = spark.read.parquet(f"{out}/open/batch=4").where("open")
    assert {str(r.day) for r in state.collect()} == {"2011-03-01", "2011-03-02", "2011-02-20"}
