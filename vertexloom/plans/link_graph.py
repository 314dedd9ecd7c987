"""Queries over the structured link graph: ``link_nodes`` (vertices) and
``link_arcs`` (directed, weighted, timestamped links).

Vertices are ``link_nodes`` rows keyed by ``node_id``.  An arc with a null
``dst_id`` links nowhere and is skipped by every graph computation; arcs to
ids that are no node are counted in degrees but their messages are dropped.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import min_of, sum_of
from vertexloom.operators.relational import paged_lists
from vertexloom.plans import distances, pagerank
from vertexloom.session import read_table, work_dir

DEFAULT_TOP_K = 20


def nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_nodes")


def arcs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_arcs")


def rank_edges(arc_table: DataFrame) -> DataFrame:
    """Rank edges: arcs with a target, every row counted.  Those of unknown sources never send."""
    return arc_table.where(F.col("dst_id").isNotNull()).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )


def rank_run(
    node_table: DataFrame,
    arc_table: DataFrame,
    *,
    last_step: int = 10,
    until_quiet: bool = False,
    collect_history: bool = False,
    num_partitions: int | None = None,
) -> ss.RunResult:
    """Ten (or ``last_step``) rank updates over the link graph, N = node count.

    Fails if node ids repeat or are null.
    """
    vertices = node_table.select(F.col("node_id").alias("id"))
    return pagerank.pagerank(
        vertices,
        rank_edges(arc_table),
        last_step=last_step,
        until_quiet=until_quiet,
        collect_history=collect_history,
        num_partitions=num_partitions,
    )


def link_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every node after ten updates: ``node_id, rank``."""
    result = rank_run(nodes(spark, folder), arcs(spark, folder))
    return result.vertices.select(F.col("id").alias("node_id"), "rank")


def link_graph_rank_steps(spark: SparkSession, folder: str, t: int = 10) -> DataFrame:
    """Ranks after ``t`` updates (``t = 0`` gives 1/N): ``node_id, rank``."""
    if t < 0:
        raise ValueError("t must be >= 0")
    result = rank_run(nodes(spark, folder), arcs(spark, folder), last_step=t)
    return result.vertices.select(F.col("id").alias("node_id"), "rank")


def link_graph_rank_until_quiet(spark: SparkSession, folder: str) -> DataFrame:
    """Vote-to-halt ranks and the step after which the run ended: ``node_id, rank, last_step``."""
    result = rank_run(nodes(spark, folder), arcs(spark, folder), until_quiet=True)
    return result.vertices.select(
        F.col("id").alias("node_id"), "rank", F.lit(result.last_step).cast("int").alias("last_step")
    )


def link_graph_rank_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Rank per namespace: ``ns, nodes, rank_sum, max_rank``."""
    node_table = nodes(spark, folder)
    ranks = rank_run(node_table, arcs(spark, folder)).vertices
    return (
        node_table.select(F.col("node_id").alias("id"), "ns")
        .join(ranks, "id")
        .groupBy("ns")
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.sum("rank").alias("rank_sum"),
            F.max("rank").alias("max_rank"),
        )
    )


def link_graph_rank_report_of(
    node_table: DataFrame, arc_table: DataFrame, threshold: float, out_dir: str | None = None
) -> DataFrame:
    """Nodes with rank >= threshold: ``node_id, title, rank``; also written as
    ``node_id<TAB>rank`` text lines to ``out_dir`` when given."""
    ranks = rank_run(node_table, arc_table).vertices
    report = (
        ranks.where(F.col("rank") >= F.lit(threshold))
        .join(node_table.select(F.col("node_id").alias("id"), "title"), "id")
        .select(F.col("id").alias("node_id"), "title", "rank")
    )
    if out_dir is not None:
        report.select(F.concat_ws("\t", F.col("node_id").cast("string"), F.col("rank").cast("string"))).write.text(
            out_dir
        )
    return report


def link_graph_rank_report(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Ranking report, also written as text lines; the default threshold is 1.5/N."""
    node_table = nodes(spark, folder)
    if threshold is None:
        threshold = 1.5 / node_table.count()
    out = work_dir(spark, "link_graph_rank_report")
    return link_graph_rank_report_of(node_table, arcs(spark, folder), threshold, out_dir=out)


def source_distances_of(
    node_table: DataFrame, arc_table: DataFrame, sources: DataFrame, *, num_partitions: int | None = None
) -> ss.RunResult:
    ids = node_table.select(F.col("node_id").alias("id"))
    edges = arc_table.where(F.col("dst_id").isNotNull() & F.col("weight").isNotNull()).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight"
    )
    starts = sources.groupBy(F.col("node_id").alias("id")).agg(F.min("start_dist").alias("start"))
    return distances.shortest_distances(ids, edges, starts, num_partitions=num_partitions)


def link_graph_source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Least distances from every listed start node: ``node_id, dist``."""
    result = source_distances_of(
        nodes(spark, folder), arcs(spark, folder), read_table(spark, folder, "source_nodes")
    )
    return result.vertices.select(F.col("id").alias("node_id"), "dist")


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Least node id of each node's weakly connected component: ``node_id, component``."""
    node_table = nodes(spark, folder)
    edges = arcs(spark, folder).where(F.col("dst_id").isNotNull()).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )
    found = distances.weakly_connected_components(node_table.select(F.col("node_id").alias("id")), edges)
    return found.select(F.col("id").alias("node_id"), "component")


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per weakly connected component: ``component, size``."""
    return (
        weakly_connected_components(spark, folder)
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("size"))
    )


# ---------------------------------------------------------------- one round of messages


def _arc_messages(arc_table: DataFrame, value: str) -> DataFrame:
    return arc_table.where(F.col("dst_id").isNotNull()).select(
        F.col("dst_id").alias("dst"), F.col(value).alias("value")
    )


def _node_ids(spark: SparkSession, folder: str) -> DataFrame:
    return nodes(spark, folder).select(F.col("node_id").alias("id"))


def message_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """One round of weight messages: ``node_id, inbox, has_mail``."""
    msgs = _arc_messages(arcs(spark, folder), "weight").where(F.col("value").isNotNull())
    combiner = sum_of(0)
    delivered = ss.deliver(_node_ids(spark, folder), ss.combine_messages(msgs, combiner), combiner)
    return delivered.select(
        F.col("id").alias("node_id"), F.col(ss.INBOX).cast("bigint").alias("inbox"), ss.HAS_MAIL
    )


def min_inbound_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Least incoming weight per node (null without mail): ``node_id, min_weight``."""
    msgs = _arc_messages(arcs(spark, folder), "weight").where(F.col("value").isNotNull())
    combiner = min_of()
    delivered = ss.deliver(_node_ids(spark, folder), ss.combine_messages(msgs, combiner), combiner)
    return delivered.select(F.col("id").alias("node_id"), F.col(ss.INBOX).cast("bigint").alias("min_weight"))


def inbound_anchor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null anchor arriving at each node, sorted: ``node_id, anchors``.

    Anchors are collected per (target, page) first, so the collection work
    for a hub is spread over many tasks before the sorted pages are merged.
    """
    msgs = (
        _arc_messages(arcs(spark, folder), "anchor")
        .where(F.col("value").isNotNull())
        .withColumn("_page", F.pmod(F.xxhash64("value", F.monotonically_increasing_id()), F.lit(64)))
    )
    pages = msgs.groupBy("dst", "_page").agg(F.array_sort(F.collect_list("value")).alias("_vals"))
    lists = pages.groupBy("dst").agg(F.array_sort(F.flatten(F.collect_list("_vals"))).alias("anchors"))
    ids = _node_ids(spark, folder)
    return ids.join(lists, ids["id"] == lists["dst"], "left").select(
        F.col("id").alias("node_id"), F.coalesce("anchors", F.array().cast("array<string>")).alias("anchors")
    )


def inbound_anchor_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The anchors arriving at each node in lists of bounded length: ``node_id, page, anchors``."""
    messages = _arc_messages(arcs(spark, folder), "anchor").withColumnRenamed("dst", "id")
    return paged_lists(_node_ids(spark, folder), messages).toDF("node_id", "page", "anchors")


def arc_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``node_id, out_degree, distinct_targets`` as the rank program counts them."""
    out = (
        arcs(spark, folder)
        .where(F.col("dst_id").isNotNull())
        .groupBy("src_id")
        .agg(F.count(F.lit(1)).alias("out_degree"), F.count_distinct("dst_id").alias("distinct_targets"))
    )
    ids = _node_ids(spark, folder)
    return ids.join(out, ids["id"] == out["src_id"], "left").select(
        F.col("id").alias("node_id"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("distinct_targets", F.lit(0)).cast("bigint").alias("distinct_targets"),
    )


def in_degrees(node_table: DataFrame, arc_table: DataFrame) -> DataFrame:
    """``id, in_degree`` for every node, zeros included."""
    counts = (
        arc_table.where(F.col("dst_id").isNotNull())
        .groupBy("dst_id")
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )
    ids = node_table.select(F.col("node_id").alias("id"))
    return ids.join(counts, ids["id"] == counts["dst_id"], "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")
    )


def top_linked_nodes(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` nodes with the most in-links: ``position, node_id, title, in_degree``."""
    node_table = nodes(spark, folder)
    top = (
        in_degrees(node_table, arcs(spark, folder))
        .orderBy(F.col("in_degree").desc(), F.col("id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("in_degree").desc(), F.col("id").asc())
    return top.join(node_table.select(F.col("node_id").alias("id"), "title"), "id").select(
        F.row_number().over(order).cast("int").alias("position"),
        F.col("id").alias("node_id"),
        "title",
        "in_degree",
    )


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate in-degree quantiles (p = 0.5, 0.9, 0.99, 0.999) with rank error <= 1%."""
    probabilities = [0.5, 0.9, 0.99, 0.999]
    degrees = in_degrees(nodes(spark, folder), arcs(spark, folder))
    q = degrees.agg(
        F.percentile_approx("in_degree", probabilities, 1000).alias("q")
    )
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probabilities]).alias("p"), F.col("q").alias("in_degree")
            )
        )
    ).select(F.col("p").cast("double"), F.col("in_degree").cast("bigint"))


def heavy_link_targets(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Targets drawing at least ``share`` of all arcs with a target: ``dst_id, links``.

    Counts are combined map-side, so a hub target costs one partial count
    per task; only targets at or above half the share survive the filter.
    """
    linked = arcs(spark, folder).where(F.col("dst_id").isNotNull())
    n = linked.count()
    counts = linked.groupBy("dst_id").agg(F.count(F.lit(1)).alias("links"))
    return counts.where(F.col("links") >= F.lit(share * n))


def arc_table_clean_of(
    arc_table: DataFrame, out_dir: str | None = None, buckets: int | None = None, name: str | None = None
) -> DataFrame:
    """One row per (src, dst): ``src_id, dst_id, arcs, min_weight, first_seen, last_seen``.

    When ``out_dir`` is given the table is written there bucketed by
    ``src_id`` so later runs can join on the source without a shuffle; they
    find it in the catalog as ``name`` (by default a new one).
    """
    clean = (
        arc_table.where(F.col("dst_id").isNotNull())
        .groupBy("src_id", "dst_id")
        .agg(
            F.count(F.lit(1)).alias("arcs"),
            F.min("weight").alias("min_weight"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    if out_dir is not None:
        spark = arc_table.sparkSession
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        name = name or f"arc_table_clean_{uuid.uuid4().hex[:12]}"
        # One task for each bucket writes one file for it.
        clean.repartition(n, "src_id").write.format("parquet").bucketBy(n, "src_id").sortBy("src_id").option(
            "path", out_dir
        ).saveAsTable(name)
        return spark.table(name)
    return clean


def arc_table_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean edge table of the link arcs, stored bucketed by source for later runs."""
    return arc_table_clean_of(arcs(spark, folder), out_dir=work_dir(spark, "arc_table"))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered node pairs linked both ways: ``a, b, a_to_b, b_to_a``.

    Arcs are counted per ordered pair first, then each pair is keyed by its
    unordered form, so the self-join is on a two-column key, never a
    fan-out within a hub.
    """
    pairs = (
        arcs(spark, folder)
        .where(F.col("dst_id").isNotNull() & (F.col("src_id") != F.col("dst_id")))
        .groupBy("src_id", "dst_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = pairs.select(
        F.least("src_id", "dst_id").alias("a"),
        F.greatest("src_id", "dst_id").alias("b"),
        F.when(F.col("src_id") < F.col("dst_id"), F.col("n")).otherwise(F.lit(0)).alias("ab"),
        F.when(F.col("src_id") > F.col("dst_id"), F.col("n")).otherwise(F.lit(0)).alias("ba"),
    )
    return (
        keyed.groupBy("a", "b")
        .agg(F.sum("ab").alias("a_to_b"), F.sum("ba").alias("b_to_a"))
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
        .select("a", "b", F.col("a_to_b").cast("bigint"), F.col("b_to_a").cast("bigint"))
    )


def daily_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: ``day, arcs, sources, null_targets``."""
    return (
        arcs(spark, folder)
        .groupBy(utc_date(F.col("seen_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("arcs"),
            F.count_distinct("src_id").alias("sources"),
            F.count_if(F.col("dst_id").isNull()).cast("bigint").alias("null_targets"),
        )
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def arc_checks(spark: SparkSession, folder: str) -> DataFrame:
    """``any_self_loop, all_weights_valid, any_future`` over all arcs.

    On an empty table the any-checks are false and the all-check true.
    """
    from vertexloom.operators.relational import exists, forall

    table = arcs(spark, folder)
    future = F.col("seen_at") > F.lit(datetime(2012, 1, 1, tzinfo=timezone.utc))
    return table.agg(
        exists(F.col("dst_id") == F.col("src_id")).alias("any_self_loop"),
        forall(F.col("weight").isNotNull() & (F.col("weight") >= 0)).alias("all_weights_valid"),
        exists(future).alias("any_future"),
    )


def asymmetric_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per key on either side: ``key, title, has_entity, total, messages``."""
    from vertexloom.operators.relational import asymmetric_group_of

    entities = nodes(spark, folder).select(F.col("node_id").alias("key"), "title")
    msgs = arcs(spark, folder).where(F.col("dst_id").isNotNull()).select(
        F.col("dst_id").alias("key"), F.coalesce("weight", F.lit(0)).alias("value")
    )
    grouped = asymmetric_group_of(entities, msgs, sum_of(0), count=True)
    return grouped.select(
        "key",
        F.col("entity.title").alias("title"),
        "has_entity",
        F.col("combined").cast("bigint").alias("total"),
        F.col("messages").cast("bigint"),
    )


def vertex_message_union(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged union of node rows and arc messages: ``key, kind, value``."""
    from vertexloom.operators.relational import tagged_union

    vertex_rows = nodes(spark, folder).select(F.col("node_id").alias("key"))
    message_rows = arcs(spark, folder).where(F.col("dst_id").isNotNull()).select(
        F.col("dst_id").alias("key"), F.col("weight").alias("value")
    )
    return tagged_union(vertex_rows, message_rows)


def graph_file_export_lines(node_table: DataFrame, arc_table: DataFrame, sources: DataFrame) -> DataFrame:
    """Render the link graph and its starts as graph-file lines (``line``)."""
    from vertexloom.sources.graph_file import graph_file_lines

    return graph_file_lines(
        vertices=node_table.select(F.col("node_id").alias("id")),
        edges=arc_table.where(F.col("dst_id").isNotNull() & F.col("weight").isNotNull()).select(
            F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight"
        ),
        starts=sources.select(F.col("node_id").alias("id"), F.col("start_dist").alias("start")),
    )


def graph_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """The link graph as graph-file lines, written as one text folder that the
    distance job can read back; returns the lines as written."""
    lines = graph_file_export_lines(
        nodes(spark, folder), arcs(spark, folder), read_table(spark, folder, "source_nodes")
    )
    out = work_dir(spark, "graph_file_export")
    write_graph_file(lines, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def write_graph_file(lines: DataFrame, out_dir: str) -> None:
    """Write graph-file lines as one text folder, no header."""
    lines.write.text(out_dir)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement restates one query over link_nodes / link_arcs /
# source_nodes; the tests run them in DuckDB and compare.

MESSAGE_DELIVERY_SQL = """
SELECT n.node_id, CAST(coalesce(m.s, 0) AS BIGINT) AS inbox, m.c IS NOT NULL AS has_mail
FROM link_nodes n
LEFT JOIN (SELECT dst_id, sum(weight) AS s, count(*) AS c FROM link_arcs
           WHERE dst_id IS NOT NULL AND weight IS NOT NULL GROUP BY dst_id) m ON m.dst_id = n.node_id
"""

MIN_INBOUND_WEIGHT_SQL = """
SELECT n.node_id, m.w AS min_weight
FROM link_nodes n
LEFT JOIN (SELECT dst_id, min(weight) AS w FROM link_arcs
           WHERE dst_id IS NOT NULL AND weight IS NOT NULL GROUP BY dst_id) m ON m.dst_id = n.node_id
"""

ARC_OUT_DEGREES_SQL = """
SELECT n.node_id, coalesce(o.d, 0) AS out_degree, coalesce(o.t, 0) AS distinct_targets
FROM link_nodes n
LEFT JOIN (SELECT src_id, count(*) AS d, count(DISTINCT dst_id) AS t FROM link_arcs
           WHERE dst_id IS NOT NULL GROUP BY src_id) o ON o.src_id = n.node_id
"""

ASYMMETRIC_GROUP_SQL = """
SELECT coalesce(n.node_id, m.dst_id) AS key, n.title, n.node_id IS NOT NULL AS has_entity,
       CAST(coalesce(m.total, 0) AS BIGINT) AS total, coalesce(m.c, 0) AS messages
FROM link_nodes n
FULL OUTER JOIN (SELECT dst_id, sum(coalesce(weight, 0)) AS total, count(*) AS c FROM link_arcs
                 WHERE dst_id IS NOT NULL GROUP BY dst_id) m ON m.dst_id = n.node_id
"""

VERTEX_MESSAGE_UNION_SQL = """
SELECT node_id AS key, 'vertex' AS kind, CAST(NULL AS BIGINT) AS value FROM link_nodes
UNION ALL
SELECT dst_id AS key, 'message' AS kind, weight AS value FROM link_arcs WHERE dst_id IS NOT NULL
"""

ARC_CHECKS_SQL = """
SELECT coalesce(bool_or(dst_id = src_id), false) AS any_self_loop,
       coalesce(bool_and(coalesce(weight >= 0, false)), true) AS all_weights_valid,
       coalesce(bool_or(seen_at > TIMESTAMPTZ '2012-01-01 00:00:00+00'), false) AS any_future
FROM link_arcs
"""

ARC_TABLE_CLEAN_SQL = """
SELECT src_id, dst_id, count(*) AS arcs, min(weight) AS min_weight,
       timezone('UTC', min(seen_at)) AS first_seen, timezone('UTC', max(seen_at)) AS last_seen
FROM link_arcs WHERE dst_id IS NOT NULL GROUP BY src_id, dst_id
"""

RECIPROCAL_LINKS_SQL = """
WITH p AS (SELECT src_id, dst_id, count(*) AS n FROM link_arcs
           WHERE dst_id IS NOT NULL AND src_id <> dst_id GROUP BY src_id, dst_id)
SELECT x.src_id AS a, x.dst_id AS b, x.n AS a_to_b, y.n AS b_to_a
FROM p x JOIN p y ON x.src_id = y.dst_id AND x.dst_id = y.src_id
WHERE x.src_id < x.dst_id
"""

TOP_LINKED_NODES_SQL = """
WITH d AS (
  SELECT n.node_id, n.title, coalesce(c.k, 0) AS in_degree
  FROM link_nodes n
  LEFT JOIN (SELECT dst_id, count(*) AS k FROM link_arcs WHERE dst_id IS NOT NULL GROUP BY dst_id) c
    ON c.dst_id = n.node_id)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, node_id) AS INTEGER) AS position,
       node_id, title, in_degree
FROM d ORDER BY in_degree DESC, node_id LIMIT 20
"""

DAILY_LINK_COUNTS_SQL = """
SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, count(*) AS arcs,
       count(DISTINCT src_id) AS sources, count(*) FILTER (WHERE dst_id IS NULL) AS null_targets
FROM link_arcs GROUP BY 1
"""

LINK_GRAPH_SOURCE_DISTANCES_SQL = """
WITH RECURSIVE
v AS (SELECT node_id AS id FROM link_nodes),
e AS (SELECT src_id AS src, dst_id AS dst, weight FROM link_arcs
      WHERE dst_id IS NOT NULL AND weight IS NOT NULL),
s AS (SELECT node_id AS id, min(start_dist) AS d FROM source_nodes
      WHERE node_id IN (SELECT id FROM v) GROUP BY node_id),
p(id, dist) USING KEY (id) AS (
  SELECT id, d FROM s
  UNION ALL
  SELECT e.dst, min(p.dist + e.weight)
  FROM p JOIN e ON e.src = p.id JOIN v ON v.id = e.dst
  LEFT JOIN recurring.p old ON old.id = e.dst
  WHERE old.dist IS NULL OR p.dist + e.weight < old.dist
  GROUP BY e.dst)
SELECT v.id AS node_id, p.dist FROM v LEFT JOIN p USING (id)
"""

WEAKLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE
v AS (SELECT node_id AS id FROM link_nodes),
e AS (SELECT src_id AS a, dst_id AS b FROM link_arcs
      WHERE dst_id IN (SELECT id FROM v) AND src_id IN (SELECT id FROM v)),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
c(id, comp) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION ALL
  SELECT u.b, min(c.comp)
  FROM c JOIN u ON u.a = c.id
  JOIN recurring.c old ON old.id = u.b
  WHERE c.comp < old.comp
  GROUP BY u.b)
SELECT id AS node_id, comp AS component FROM c
"""

GRAPH_FILE_EXPORT_SQL = """
SELECT concat_ws(chr(9), CAST(src_id AS VARCHAR), CAST(dst_id AS VARCHAR), CAST(weight AS VARCHAR)) AS line
FROM link_arcs WHERE dst_id IS NOT NULL AND weight IS NOT NULL
UNION ALL SELECT CAST(node_id AS VARCHAR) FROM link_nodes
UNION ALL SELECT concat_ws(chr(9), CAST(node_id AS VARCHAR), CAST(start_dist AS VARCHAR)) FROM source_nodes
"""
