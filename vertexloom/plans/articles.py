"""Queries over an article dump: parsing, validation, the link graph and ranking.

Each public function takes ``(spark, folder)``, reads the ``dump_lines``
table (one raw line per row) from that folder and returns a DataFrame; the
``*_of`` helpers take DataFrames and do the work, so a caller can feed lines
from any source (text files, a stream batch, another table).

The XML bodies are parsed exactly once per run: the kept articles with their
extracted links are written to the shared work folder, and every later stage
(edges, degrees, ranking, reports) reads that stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.relational import paged_lists
from vertexloom.plans import distances, pagerank
from vertexloom.session import read_table, stash, work_dir
from vertexloom.sources import dump

DEFAULT_HUB_TITLE = "Main Index"


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines").select("line")


@dataclass
class LinkGraph:
    """A dump's link graph, parsed once and stored.

    ``articles``: ``title, links, malformed, null_body, copies`` per kept title.
    ``n_lines``: count of all dump lines (the rank job's N).
    """

    articles: DataFrame
    n_lines: int

    @property
    def vertices(self) -> DataFrame:
        return self.articles.select(F.col("title").alias("id"))

    @property
    def edges(self) -> DataFrame:
        """One row per link occurrence: ``src, dst``."""
        return self.articles.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def link_graph_of(lines: DataFrame, *, store: bool = True) -> LinkGraph:
    """Parse, de-duplicate and extract links; with ``store`` the kept articles and
    their links are written once to the shared work folder."""
    n_lines = lines.count()
    articles = dump.article_links(dump.kept_articles(lines))
    if store:
        articles = stash(articles, "article_links")
    return LinkGraph(articles=articles, n_lines=n_lines)


# ---------------------------------------------------------------- parsing and validation


def dump_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted dump lines as ``title, body, fields`` with the body decoded."""
    return dump.accepted_articles(dump_lines(spark, folder)).select("title", "body", "fields")


def dump_rejected_lines_of(
    lines: DataFrame, *, quarantine_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Lines that cannot be articles (``line, fields``); written to ``quarantine_dir``
    when given, or a failure in strict mode."""
    rejected = dump.rejected_lines(lines)
    if strict:
        dump.fail_on_rejected(rejected)
    if quarantine_dir is not None:
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
        return lines.sparkSession.read.parquet(quarantine_dir)
    return rejected


def dump_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected dump lines (fewer than four fields), repeats kept, written to a
    quarantine folder under the shared work folder."""
    out = work_dir(spark, "dump_quarantine")
    return dump_rejected_lines_of(dump_lines(spark, folder), quarantine_dir=out)


def dump_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts: lines, accepted, rejected, titles, null and malformed bodies, links.

    Each figure is one distributed aggregate; malformed bodies are found by
    parsing each distinct non-null body once, and links are counted over the
    kept articles.
    """
    from vertexloom.functions.links import extract_links

    lines = dump_lines(spark, folder)
    parsed = dump.parse_lines(lines)
    accepted = dump.accepted_articles(lines)
    line_counts = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("accepted").cast("bigint").alias("accepted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected"),
    ).collect()[0]
    title_counts = accepted.agg(
        F.count_distinct("title").alias("titles"),
        F.count_if(F.col("body").isNull()).cast("bigint").alias("null_bodies"),
    ).collect()[0]
    malformed = (
        accepted.where(F.col("body").isNotNull())
        .groupBy("body")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.when(extract_links(F.col("body")).getField("malformed"), F.col("n"))).alias("m"))
        .collect()[0]["m"]
    )
    links = (
        dump.article_links(dump.kept_articles(lines))
        .agg(F.sum(F.size("links")).alias("links"))
        .collect()[0]["links"]
    )
    row = (
        line_counts["lines"],
        line_counts["accepted"],
        line_counts["rejected"],
        title_counts["titles"],
        title_counts["null_bodies"],
        malformed or 0,
        links or 0,
    )
    return spark.createDataFrame(
        [row],
        "lines bigint, accepted bigint, rejected bigint, titles bigint, "
        "null_bodies bigint, malformed bigint, links bigint",
    )


def article_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One article per title: ``title, line, copies`` (the smallest raw line wins)."""
    return dump.kept_articles(dump_lines(spark, folder)).select("title", "line", "copies")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles on two or more accepted lines: ``title, copies, versions``."""
    accepted = dump.accepted_articles(dump_lines(spark, folder))
    return (
        accepted.groupBy("title")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("line").alias("versions"))
        .where(F.col("copies") >= 2)
    )


def article_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Newest revision per title: ``title, page_id, modified, line``, merged into
    a title-keyed table (empty at first) under the shared work folder."""
    table = work_dir(spark, "latest_revisions")
    return upsert_latest_revisions(table, dump.latest_revisions(dump_lines(spark, folder)))


def upsert_latest_revisions(table_dir: str, updates: DataFrame) -> DataFrame:
    """Merge revisions into the title-keyed table at ``table_dir``.

    The table is stored as numbered versions; the merge reads the newest
    version, keeps per title the newer of the stored and the incoming
    revision (late, older revisions never win) and writes the next version.
    """
    spark = updates.sparkSession
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = (
        sorted(
            int(st.getPath().getName()[2:])
            for st in fs.listStatus(root)
            if st.getPath().getName().startswith("v=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        )
        if fs.exists(root)
        else []
    )
    existing = spark.read.parquet(f"{table_dir}/v={versions[-1]}") if versions else None
    merged = merge_latest_revisions(existing, updates.select("title", "page_id", "modified", "line"))
    target = f"{table_dir}/v={(versions[-1] + 1) if versions else 0}"
    merged.write.mode("overwrite").parquet(target)  # an interrupted write may have left part of it
    return spark.read.parquet(target)


def merge_latest_revisions(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert revisions into a title-keyed table, replacing only older versions."""
    both = updates if existing is None else existing.unionByName(updates)
    return (
        both.groupBy("title")
        .agg(
            F.min(
                F.struct(
                    dump.latest_order_key(F.col("modified"), F.col("line")).alias("key"),
                    F.col("page_id"),
                    F.col("modified"),
                )
            ).alias("best")
        )
        .select("title", "best.page_id", "best.modified", F.col("best.key.line").alias("line"))
    )


# ---------------------------------------------------------------- links


def article_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every kept article: ``title, links, malformed``."""
    return link_graph_of(dump_lines(spark, folder)).articles.select("title", "links", "malformed")


def malformed_articles_of(lines: DataFrame) -> DataFrame:
    """Distinct ``title, body`` of accepted lines whose non-null body is not well-formed."""
    from vertexloom.functions.links import extract_links

    distinct = (
        dump.accepted_articles(lines)
        .where(F.col("body").isNotNull())
        .select("title", "body")
        .distinct()
    )
    return distinct.where(extract_links(F.col("body")).getField("malformed")).select("title", "body")


def malformed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles with a body that is not well-formed XML, before de-duplication,
    written as a report to a side folder."""
    out = work_dir(spark, "malformed_articles")
    malformed_articles_of(dump_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def article_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``title, out_degree, distinct_targets`` per kept title."""
    articles = link_graph_of(dump_lines(spark, folder)).articles
    return articles.select(
        "title",
        F.size("links").cast("bigint").alias("out_degree"),
        F.size(F.array_distinct("links")).cast("bigint").alias("distinct_targets"),
    )


def article_in_links(spark: SparkSession, folder: str) -> DataFrame:
    """``title, in_links, sources`` per kept title, zero counts included."""
    graph = link_graph_of(dump_lines(spark, folder))
    counts = (
        graph.edges.groupBy("dst")
        .agg(F.count(F.lit(1)).alias("in_links"), F.count_distinct("src").alias("sources"))
        .withColumnRenamed("dst", "title")
    )
    return (
        graph.articles.select("title")
        .join(counts, "title", "left")
        .select(
            "title",
            F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
            F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"),
        )
    )


def missing_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Red links: ``target, links, sources`` for link texts that are no kept title."""
    graph = link_graph_of(dump_lines(spark, folder))
    titles = graph.articles.select(F.col("title").alias("dst"))
    # Counted before the titles are joined, so a hub is one row there.
    counts = graph.edges.groupBy("dst").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("sources"))
    return counts.join(titles, "dst", "left_anti").withColumnRenamed("dst", "target")


def linkless_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Kept titles without links and why: ``title, reason``."""
    articles = link_graph_of(dump_lines(spark, folder)).articles
    return articles.where(F.size("links") == 0).select(
        "title",
        F.when(F.col("null_body"), F.lit("null_body"))
        .when(F.col("malformed"), F.lit("malformed"))
        .otherwise(F.lit("no_links"))
        .alias("reason"),
    )


def article_graph_tables(graph: LinkGraph) -> tuple[DataFrame, DataFrame]:
    """Stored-graph tables: vertices ``title, out_degree`` and edges
    ``src, dst, links, dst_known``."""
    vertices = graph.articles.select("title", F.size("links").cast("bigint").alias("out_degree"))
    titles = graph.articles.select(F.col("title").alias("dst"), F.lit(True).alias("_known"))
    edges = (
        graph.edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("links"))
        .join(titles, "dst", "left")
        .select("src", "dst", "links", F.coalesce("_known", F.lit(False)).alias("dst_known"))
    )
    return vertices, edges


def build_article_graph(
    lines: DataFrame, out_dir: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write ``vertices``, ``edges``, ``quarantine`` and ``malformed`` tables under
    ``out_dir``; return the stored vertex and edge tables."""
    spark = lines.sparkSession
    dump_rejected_lines_of(lines, quarantine_dir=f"{out_dir}/quarantine", strict=strict)
    graph = link_graph_of(lines)
    graph.articles.where("malformed").select("title").write.parquet(f"{out_dir}/malformed")
    vertices, edges = article_graph_tables(graph)
    vertices.write.parquet(f"{out_dir}/vertices")
    edges.write.parquet(f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/vertices"), spark.read.parquet(f"{out_dir}/edges")


def article_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Edge table of the dump's link graph (``src, dst, links, dst_known``),
    stored with its vertex table, quarantine and malformed report."""
    out = work_dir(spark, "article_graph")
    return build_article_graph(dump_lines(spark, folder), out)[1]


# ---------------------------------------------------------------- ranking


def rank_articles(
    graph: LinkGraph,
    *,
    mode: str = "combined",
    collect_history: bool = False,
    track_halt: bool = False,
    num_partitions: int | None = None,
    last_step: int = 10,
) -> ss.RunResult:
    """Rank a link graph.  ``mode``: ``combined`` (sum before delivery),
    ``whole_inbox`` (lists summed at the vertex) or ``vote_to_halt``."""
    if mode not in ("combined", "whole_inbox", "vote_to_halt"):
        raise ValueError(f"unknown rank mode {mode!r}")
    return pagerank.pagerank(
        graph.vertices,
        graph.edges,
        n=float(graph.n_lines),
        last_step=last_step,
        until_quiet=mode == "vote_to_halt",
        whole_inbox=mode == "whole_inbox",
        track_halt=track_halt,
        collect_history=collect_history,
        num_partitions=num_partitions,
        validate=False,  # titles are unique by construction
    )


def _ranks(spark: SparkSession, folder: str, mode: str = "combined") -> tuple[DataFrame, int]:
    graph = link_graph_of(dump_lines(spark, folder))
    result = rank_articles(graph, mode=mode)
    return result.vertices.select(F.col("id").alias("title"), "rank"), graph.n_lines


def article_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every kept article after ten updates: ``title, rank``."""
    return _ranks(spark, folder)[0]


def article_rank_list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Same ranks, with whole inboxes delivered and summed at each vertex."""
    return _ranks(spark, folder, "whole_inbox")[0]


def article_rank_vote_to_halt(spark: SparkSession, folder: str) -> DataFrame:
    """Vote-to-halt ranks with ``halted_step``: ``title, rank, halted_step``."""
    graph = link_graph_of(dump_lines(spark, folder))
    result = rank_articles(graph, mode="vote_to_halt", track_halt=True)
    return result.vertices.select(F.col("id").alias("title"), "rank", "halted_step")


def rank_superstep_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per step of the fixed run: ``step, messages_sent, active``."""
    graph = link_graph_of(dump_lines(spark, folder))
    result = rank_articles(graph, collect_history=True)
    return result.history.select(
        F.col("step").cast("int"), F.col("messages_sent").cast("bigint"), F.col("active").cast("bigint")
    )


def rank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far ranks still move per superstep of the ten-update run:
    ``step, total_change, max_change`` (sum and largest absolute change)."""
    graph = link_graph_of(dump_lines(spark, folder))
    result = pagerank.pagerank(
        graph.vertices,
        graph.edges,
        n=float(graph.n_lines),
        track_change=True,
        collect_history=True,
        validate=False,
    )
    return result.history.select(F.col("step").cast("int"), "total_change", "max_change")


def first_step_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank messages of superstep 0 per link pair: ``src, dst, messages, value, known``."""
    graph = link_graph_of(dump_lines(spark, folder))
    n = float(graph.n_lines)
    titles = graph.articles.select(F.col("title").alias("dst"), F.lit(True).alias("_known"))
    degrees = graph.articles.select(F.col("title").alias("src"), F.size("links").alias("_d"))
    return (
        graph.edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("messages"))
        .join(degrees, "src")
        .join(titles, "dst", "left")
        .select(
            "src",
            "dst",
            "messages",
            (F.lit(1.0 / n) / F.col("_d")).alias("value"),
            F.coalesce("_known", F.lit(False)).alias("known"),
        )
    )


def _first_inbox_messages(graph: LinkGraph) -> DataFrame:
    n = float(graph.n_lines)
    # The value may be computed before articles without links drop out.
    return graph.articles.select(
        F.explode("links").alias("dst"), F.try_divide(F.lit(1.0 / n), F.size("links")).alias("value")
    )


def first_step_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox at superstep 1: ``title, inbox, has_mail`` (0.0 without mail)."""
    from vertexloom.operators.combiners import sum_of

    graph = link_graph_of(dump_lines(spark, folder))
    combiner = sum_of(0.0)
    inbox = ss.combine_messages(_first_inbox_messages(graph), combiner)
    delivered = ss.deliver(graph.vertices, inbox, combiner)
    return delivered.select(F.col("id").alias("title"), F.col(ss.INBOX).alias("inbox"), ss.HAS_MAIL)


def first_step_inbox_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Whole inboxes at superstep 1: ``title, values`` sorted ascending.

    Values are first collected per (target, page) so the per-task work is
    bounded, then the sorted pages are merged into the final list.
    """
    graph = link_graph_of(dump_lines(spark, folder))
    msgs = _first_inbox_messages(graph).withColumn(
        "_page", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(64))
    )
    pages = msgs.groupBy("dst", "_page").agg(F.array_sort(F.collect_list("value")).alias("_vals"))
    lists = pages.groupBy("dst").agg(F.array_sort(F.flatten(F.collect_list("_vals"))).alias("values"))
    vertices = graph.vertices
    return (
        vertices.join(lists, vertices["id"] == lists["dst"], "left")
        .select(
            F.col("id").alias("title"),
            F.coalesce("values", F.array().cast("array<double>")).alias("values"),
        )
    )


def first_step_inbox_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whole inboxes at superstep 1 in lists of bounded length: ``title, page, values``."""
    graph = link_graph_of(dump_lines(spark, folder))
    messages = _first_inbox_messages(graph).withColumnRenamed("dst", "id")
    return paged_lists(graph.vertices, messages).withColumnRenamed("id", "title")


def rank_mass_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``n_lines, vertices, total_rank, linkless, lost_links`` of the ten-update run."""
    graph = link_graph_of(dump_lines(spark, folder))
    ranks = rank_articles(graph).vertices
    titles = graph.articles.select(F.col("title").alias("dst"))
    lost = graph.edges.join(titles, "dst", "left_anti").count()
    shape = graph.articles.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.size("links") == 0).cast("bigint").alias("linkless"),
    ).collect()[0]
    total = ranks.agg(F.sum("rank").alias("t")).collect()[0]["t"]
    return spark.createDataFrame(
        [(graph.n_lines, shape["vertices"], total, shape["linkless"], lost)],
        "n_lines bigint, vertices bigint, total_rank double, linkless bigint, lost_links bigint",
    )


def top_ranked_articles(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Leaderboard of the ``k`` highest ranks: ``position, title, rank``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own k best), so only ``k`` rows per task reach the final merge.
    """
    ranks = article_rank(spark, folder)
    top = ranks.orderBy(F.col("rank").desc(), F.col("title").asc()).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("title").asc())).cast("int").alias("position"),
        "title",
        "rank",
    )


def high_rank_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles with rank at least 1.5/N: ``title, rank, scaled``."""
    ranks, n = _ranks(spark, folder)
    return ranks.where(F.col("rank") >= F.lit(1.5 / n)).select(
        "title", "rank", (F.col("rank") * F.lit(float(n))).alias("scaled")
    )


# ---------------------------------------------------------------- hop distances on the article graph


def hops_from_title(graph: LinkGraph, title: str) -> DataFrame:
    """Fewest hops from ``title`` to every kept title: ``title, hops``."""
    start = graph.vertices.where(F.col("id") == F.lit(title))
    result = distances.hop_counts(graph.vertices, graph.edges, start, validate=False)
    return result.vertices.select(F.col("id").alias("title"), F.col("dist").alias("hops"))


def article_hops_from_title(spark: SparkSession, folder: str, title: str = DEFAULT_HUB_TITLE) -> DataFrame:
    """Hop distance from one article (default the hub index page) to every kept article."""
    return hops_from_title(link_graph_of(dump_lines(spark, folder)), title)


def rank_near_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by hop distance from the hub: ``hops, articles, rank_sum, max_rank``."""
    graph = link_graph_of(dump_lines(spark, folder))
    hops = hops_from_title(graph, DEFAULT_HUB_TITLE)
    ranks = rank_articles(graph).vertices.select(F.col("id").alias("title"), "rank")
    return (
        hops.join(ranks, "title")
        .groupBy("hops")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.sum("rank").alias("rank_sum"),
            F.max("rank").alias("max_rank"),
        )
    )


def approx_distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct link texts (HyperLogLog++, ~1% relative error) and exact kept titles."""
    articles = link_graph_of(dump_lines(spark, folder)).articles
    kept = articles.count()
    return (
        articles.select(F.explode("links").alias("t"))
        .agg(F.approx_count_distinct("t", rsd=0.01).cast("bigint").alias("targets"))
        .select("targets", F.lit(kept).cast("bigint").alias("articles"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Line rules restated over the ``dump_lines`` table for the queries that need
# no XML parsing; the tests run them in DuckDB and compare.

DUMP_SPLIT_SQL = r"""
WITH split AS (
  SELECT line,
         CASE WHEN line = '' THEN 1
              WHEN rtrim(line, chr(9)) = '' THEN 0
              ELSE len(string_split(rtrim(line, chr(9)), chr(9))) END AS fields,
         string_split(rtrim(line, chr(9)), chr(9)) AS parts
  FROM dump_lines),
acc AS (SELECT line, parts[2] AS title FROM split WHERE fields >= 4)
"""

DUMP_REJECTED_LINES_SQL = DUMP_SPLIT_SQL + (
    "SELECT line, CAST(fields AS INTEGER) AS fields FROM split WHERE fields < 4"
)

ARTICLE_DEDUP_SQL = DUMP_SPLIT_SQL + (
    "SELECT title, min(line) AS line, count(*) AS copies FROM acc GROUP BY title"
)

DUPLICATE_TITLES_SQL = DUMP_SPLIT_SQL + """
SELECT title, count(*) AS copies, count(DISTINCT line) AS versions
FROM acc GROUP BY title HAVING count(*) >= 2
"""
