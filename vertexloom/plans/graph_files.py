"""Queries over a weighted graph file: validation, stored tables and distances.

Each public function takes ``(spark, folder)`` and reads the ``graph_lines``
table (one raw line per row); the ``*_of`` helpers take a DataFrame of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.functions.text import format_report
from vertexloom.operators import superstep as ss
from vertexloom.operators.run_records import is_whole
from vertexloom.operators.relational import paged_lists
from vertexloom.plans import distances
from vertexloom.session import read_table, work_dir
from vertexloom.sources import graph_file as gf

DEFAULT_MAX_HOPS = 10


def graph_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_lines").select("line")


def graph_line_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per kind: ``kind, lines``."""
    return (
        gf.classify_lines(graph_lines(spark, folder))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def graph_file_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Declared vertex ids: ``id, lines``."""
    return gf.graph_file(graph_lines(spark, folder)).vertices


def edges_with_copies(graph: gf.GraphFile) -> DataFrame:
    """Distinct edges ``src, dst, weight, copies, dst_declared``."""
    declared = graph.vertices.select(F.col("id").alias("dst"), F.lit(True).alias("_declared"))
    return (
        graph.edge_lines.groupBy("src", "dst", "weight")
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(declared, "dst", "left")
        .select(
            "src", "dst", "weight", "copies", F.coalesce("_declared", F.lit(False)).alias("dst_declared")
        )
    )


def graph_file_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct weighted edges with their line counts and whether the target is declared."""
    return edges_with_copies(gf.graph_file(graph_lines(spark, folder)))


def graph_file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Least start value per id: ``id, start, lines``."""
    return gf.graph_file(graph_lines(spark, folder)).starts


def graph_rejected_lines_of(
    lines: DataFrame, *, quarantine_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Rejected lines ``line, bad_value``; written to ``quarantine_dir`` when given."""
    rejected = gf.graph_file(lines).rejected
    if strict:
        gf.fail_on_rejected(rejected)
    if quarantine_dir is not None:
        # A run whose driver was lost may have left a folder without whole files.
        rejected.write.mode("error" if is_whole(rejected.sparkSession, quarantine_dir) else "append").parquet(quarantine_dir)
        return lines.sparkSession.read.parquet(quarantine_dir)
    return rejected


def graph_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose weight or start value is not a 64-bit integer, written to a
    quarantine folder under the shared work folder."""
    out = work_dir(spark, "graph_quarantine")
    return graph_rejected_lines_of(graph_lines(spark, folder), quarantine_dir=out)


def graph_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency list per declared vertex: ``id, edges`` sorted by dst then weight.

    The list of a hub holds all its edge lines by definition; the sort runs
    per vertex inside the aggregate.
    """
    graph = gf.graph_file(graph_lines(spark, folder))
    lists = graph.edge_lines.groupBy("src").agg(
        F.array_sort(F.collect_list(F.struct("dst", "weight"))).alias("edges")
    )
    return (
        graph.vertices.select("id")
        .join(lists, graph.vertices["id"] == lists["src"], "left")
        .select(
            "id",
            F.coalesce("edges", F.array().cast("array<struct<dst:string,weight:bigint>>")).alias("edges"),
        )
    )


def graph_adjacency_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The edges of each declared vertex in lists of bounded length: ``id, page, edges``."""
    graph = gf.graph_file(graph_lines(spark, folder))
    edges = graph.edge_lines.select(F.col("src").alias("id"), F.struct("dst", "weight").alias("value"))
    return paged_lists(graph.vertices, edges).withColumnRenamed("values", "edges")


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``vertices, edges, starts, rejected, dangling_edges`` of a graph file."""
    lines = graph_lines(spark, folder)
    graph = gf.graph_file(lines)
    kinds = {
        row["kind"]: row["n"]
        for row in gf.classify_lines(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    vertices = graph.vertices.count()
    declared = graph.vertices.select(F.col("id").alias("dst"))
    dangling = graph.edge_lines.join(declared, "dst", "left_anti").count()
    row = (vertices, kinds.get("edge", 0), kinds.get("start", 0), kinds.get("rejected", 0), dangling)
    return spark.createDataFrame(
        [row], "vertices bigint, edges bigint, starts bigint, rejected bigint, dangling_edges bigint"
    )


def graph_load_tables(graph: gf.GraphFile) -> DataFrame:
    """Per declared vertex ``id, out_edges, start``."""
    out = graph.edge_lines.groupBy("src").agg(F.count(F.lit(1)).alias("out_edges"))
    return (
        graph.vertices.select("id")
        .join(out, graph.vertices["id"] == out["src"], "left")
        .join(graph.starts.select(F.col("id").alias("_sid"), "start"), F.col("id") == F.col("_sid"), "left")
        .select("id", F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"), "start")
    )


def load_graph_file(lines: DataFrame, out_dir: str, *, strict: bool = False) -> DataFrame:
    """Parse a graph file once into ``vertices``, ``edges``, ``starts`` and
    ``quarantine`` tables under ``out_dir``; return the stored vertex table."""
    spark = lines.sparkSession
    graph = gf.graph_file(lines, store=True)
    ss.check_unique_ids(graph.vertices)
    (
        graph.rejected.withColumn("reason", F.lit("value is not a 64-bit integer"))
        .write.parquet(f"{out_dir}/quarantine")
    )
    if strict:
        gf.fail_on_rejected(spark.read.parquet(f"{out_dir}/quarantine"))
    graph_load_tables(graph).write.parquet(f"{out_dir}/vertices")
    graph.edge_lines.write.parquet(f"{out_dir}/edges")
    graph.starts.write.parquet(f"{out_dir}/starts")
    return spark.read.parquet(f"{out_dir}/vertices")


def graph_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a graph file once into stored tables; returns the vertex table
    ``id, out_edges, start``."""
    return load_graph_file(graph_lines(spark, folder), work_dir(spark, "graph_tables"))


def distances_of(
    lines: DataFrame,
    *,
    max_hops: int | None = None,
    num_partitions: int | None = None,
    max_steps: int | None = None,
    record: str | None = None,
) -> ss.RunResult:
    """Least distances of a graph file from its start lines."""
    graph = gf.graph_file(lines, store=True)
    return distances.shortest_distances(
        graph.vertices.select("id"),
        graph.edge_lines,
        graph.starts.select("id", "start"),
        max_hops=max_hops,
        max_steps=max_steps,
        num_partitions=num_partitions,
        collect_history=True,
        validate=False,  # declared ids are grouped, hence unique
        record=record,
    )


def distance_report_lines(result: ss.RunResult) -> DataFrame:
    """``id, dist, report`` with ``report = id<TAB>dist`` and ``inf`` when unreached."""
    return result.vertices.select(
        "id", "dist", format_report(F.col("id"), F.col("dist"), missing="inf").alias("report")
    )


def shortest_distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Least distance to every declared vertex, run until quiet, with report text."""
    return distance_report_lines(distances_of(graph_lines(spark, folder)))


def shortest_distances_max_hops(
    spark: SparkSession, folder: str, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Distances over paths of at most ``max_hops`` edges: ``id, dist``."""
    return distances_of(graph_lines(spark, folder), max_hops=max_hops).vertices.select("id", "dist")


def distance_superstep_history(spark: SparkSession, folder: str) -> DataFrame:
    """``step, improved, messages_sent`` of a run-until-quiet distance job."""
    result = distances_of(graph_lines(spark, folder))
    return result.history.select(
        F.col("step").cast("int"), F.col("improved").cast("bigint"), F.col("messages_sent").cast("bigint")
    )


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Declared vertices per least distance (null = unreached): ``dist, vertices``."""
    result = distances_of(graph_lines(spark, folder))
    return result.vertices.groupBy("dist").agg(F.count(F.lit(1)).alias("vertices"))


def hop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest edges from any start id to each declared vertex: ``id, hops``."""
    graph = gf.graph_file(graph_lines(spark, folder), store=True)
    result = distances.hop_counts(
        graph.vertices.select("id"), graph.edge_lines, graph.starts.select("id"), validate=False
    )
    return result.vertices.select("id", F.col("dist").alias("hops"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement restates one query over the ``graph_lines`` table; the tests
# run them in DuckDB and compare with the Spark results.

GRAPH_RECORDS_SQL = r"""
WITH split AS (
  SELECT line,
         regexp_full_match(line, '[ \t\n\x0b\f\r]*') AS is_blank,
         regexp_matches(line, '^[ \t\n\x0b\f\r]*#') AS is_comment,
         string_split(rtrim(line, chr(9)), chr(9)) AS parts
  FROM graph_lines),
typed AS (
  SELECT line, is_blank, is_comment, parts, len(parts) AS n,
         CASE len(parts) WHEN 3 THEN parts[3] WHEN 2 THEN parts[2] END AS raw_value
  FROM split),
rec AS (
  SELECT line, parts, n, raw_value,
         CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+') THEN TRY_CAST(raw_value AS BIGINT) END AS value,
         CASE
           WHEN is_blank THEN 'blank'
           WHEN is_comment THEN 'comment'
           WHEN raw_value IS NOT NULL
                AND (NOT regexp_full_match(raw_value, '[+-]?[0-9]+') OR TRY_CAST(raw_value AS BIGINT) IS NULL)
             THEN 'rejected'
           WHEN n = 3 THEN 'edge'
           WHEN n = 2 THEN 'start'
           WHEN n = 1 THEN 'vertex'
           ELSE 'wide'
         END AS kind
  FROM typed),
decl AS (SELECT parts[1] AS id FROM rec WHERE kind IN ('edge', 'start', 'vertex', 'wide')),
edges AS (SELECT parts[1] AS src, parts[2] AS dst, value AS weight FROM rec WHERE kind = 'edge'),
starts AS (SELECT parts[1] AS id, value FROM rec WHERE kind = 'start')
"""

GRAPH_LINE_KINDS_SQL = GRAPH_RECORDS_SQL + "SELECT kind, count(*) AS lines FROM rec GROUP BY kind"

GRAPH_FILE_VERTICES_SQL = GRAPH_RECORDS_SQL + "SELECT id, count(*) AS lines FROM decl GROUP BY id"

GRAPH_FILE_EDGES_SQL = GRAPH_RECORDS_SQL + """
SELECT e.src, e.dst, e.weight, count(*) AS copies,
       e.dst IN (SELECT id FROM decl) AS dst_declared
FROM edges e GROUP BY e.src, e.dst, e.weight
"""

GRAPH_FILE_STARTS_SQL = GRAPH_RECORDS_SQL + (
    "SELECT id, min(value) AS start, count(*) AS lines FROM starts GROUP BY id"
)

GRAPH_REJECTED_LINES_SQL = GRAPH_RECORDS_SQL + (
    "SELECT line, raw_value AS bad_value FROM rec WHERE kind = 'rejected'"
)

GRAPH_COUNTS_SQL = GRAPH_RECORDS_SQL + """
SELECT (SELECT count(DISTINCT id) FROM decl) AS vertices,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM starts) AS starts,
       (SELECT count(*) FROM rec WHERE kind = 'rejected') AS rejected,
       (SELECT count(*) FROM edges WHERE dst NOT IN (SELECT id FROM decl)) AS dangling_edges
"""

GRAPH_FILE_LOAD_SQL = GRAPH_RECORDS_SQL + """
SELECT d.id,
       (SELECT count(*) FROM edges e WHERE e.src = d.id) AS out_edges,
       (SELECT min(value) FROM starts s WHERE s.id = d.id) AS start
FROM (SELECT DISTINCT id FROM decl) d
"""

# Least distances restated with DuckDB's keyed recursion: a vertex's row is
# replaced whenever a shorter distance reaches it.
GRAPH_DISTANCE_CTE_SQL = GRAPH_RECORDS_SQL.replace("WITH split AS", "WITH RECURSIVE split AS", 1) + """,
s AS (SELECT id, min(value) AS d FROM starts GROUP BY id),
v AS (SELECT DISTINCT id FROM decl),
e2 AS (SELECT src, dst, min(weight) AS w FROM edges GROUP BY src, dst),
p(id, dist) USING KEY (id) AS (
  SELECT id, d FROM s
  UNION ALL
  SELECT e2.dst, min(p.dist + e2.w)
  FROM p JOIN e2 ON e2.src = p.id JOIN v ON v.id = e2.dst
  LEFT JOIN recurring.p old ON old.id = e2.dst
  WHERE old.dist IS NULL OR p.dist + e2.w < old.dist
  GROUP BY e2.dst)
"""

SHORTEST_DISTANCE_REPORT_SQL = GRAPH_DISTANCE_CTE_SQL + """
SELECT v.id, p.dist, v.id || chr(9) || coalesce(CAST(p.dist AS VARCHAR), 'inf') AS report
FROM v LEFT JOIN p USING (id)
"""

DISTANCE_HISTOGRAM_SQL = GRAPH_DISTANCE_CTE_SQL + """
SELECT p.dist, count(*) AS vertices FROM v LEFT JOIN p USING (id) GROUP BY p.dist
"""

HOP_COUNTS_SQL = GRAPH_RECORDS_SQL.replace("WITH split AS", "WITH RECURSIVE split AS", 1) + """,
v AS (SELECT DISTINCT id FROM decl),
e2 AS (SELECT DISTINCT src, dst FROM edges),
p(id, hops) USING KEY (id) AS (
  SELECT DISTINCT id, CAST(0 AS BIGINT) FROM starts
  UNION ALL
  SELECT e2.dst, min(p.hops + 1)
  FROM p JOIN e2 ON e2.src = p.id JOIN v ON v.id = e2.dst
  LEFT JOIN recurring.p old ON old.id = e2.dst
  WHERE old.hops IS NULL OR p.hops + 1 < old.hops
  GROUP BY e2.dst)
SELECT v.id, p.hops FROM v LEFT JOIN p USING (id)
"""

SHORTEST_DISTANCES_MAX_HOPS_SQL = GRAPH_RECORDS_SQL.replace("WITH split AS", "WITH RECURSIVE split AS", 1) + """,
s AS (SELECT id, min(value) AS d FROM starts GROUP BY id),
v AS (SELECT DISTINCT id FROM decl),
e2 AS (SELECT src, dst, min(weight) AS w FROM edges GROUP BY src, dst),
r(step, id, dist) AS (
  SELECT 0, v.id, s.d FROM v LEFT JOIN s USING (id)
  UNION ALL
  SELECT r.step + 1, r.id,
         CASE WHEN m.best IS NOT NULL AND (r.dist IS NULL OR m.best < r.dist) THEN m.best ELSE r.dist END
  FROM r
  LEFT JOIN (SELECT e2.dst, min(r.dist + e2.w) AS best FROM r JOIN e2 ON e2.src = r.id
             WHERE r.dist IS NOT NULL GROUP BY e2.dst) m ON m.dst = r.id
  WHERE r.step < 10)
SELECT id, dist FROM r WHERE step = 10
"""
