"""The DuckDB reference SQL beside each query states the same result as the Spark query."""

import datetime
import math
from collections import Counter

import duckdb
import pytest

from vertexloom.plans import articles, graph_files, link_graph

TABLES = ["dump_lines", "graph_lines", "link_nodes", "link_arcs", "source_nodes"]

CASES = [
    (graph_files.graph_line_kinds, graph_files.GRAPH_LINE_KINDS_SQL),
    (graph_files.graph_file_vertices, graph_files.GRAPH_FILE_VERTICES_SQL),
    (graph_files.graph_file_edges, graph_files.GRAPH_FILE_EDGES_SQL),
    (graph_files.graph_file_starts, graph_files.GRAPH_FILE_STARTS_SQL),
    (graph_files.graph_rejected_lines, graph_files.GRAPH_REJECTED_LINES_SQL),
    (graph_files.graph_counts, graph_files.GRAPH_COUNTS_SQL),
    (graph_files.graph_file_load, graph_files.GRAPH_FILE_LOAD_SQL),
    (graph_files.shortest_distance_report, graph_files.SHORTEST_DISTANCE_REPORT_SQL),
    (graph_files.distance_histogram, graph_files.DISTANCE_HISTOGRAM_SQL),
    (graph_files.hop_counts, graph_files.HOP_COUNTS_SQL),
    (graph_files.shortest_distances_max_hops, graph_files.SHORTEST_DISTANCES_MAX_HOPS_SQL),
    (articles.dump_rejected_lines, articles.DUMP_REJECTED_LINES_SQL),
    (articles.article_dedup, articles.ARTICLE_DEDUP_SQL),
    (articles.duplicate_titles, articles.DUPLICATE_TITLES_SQL),
    (link_graph.message_delivery, link_graph.MESSAGE_DELIVERY_SQL),
    (link_graph.min_inbound_weight, link_graph.MIN_INBOUND_WEIGHT_SQL),
    (link_graph.arc_out_degrees, link_graph.ARC_OUT_DEGREES_SQL),
    (link_graph.asymmetric_group, link_graph.ASYMMETRIC_GROUP_SQL),
    (link_graph.vertex_message_union, link_graph.VERTEX_MESSAGE_UNION_SQL),
    (link_graph.arc_checks, link_graph.ARC_CHECKS_SQL),
    (link_graph.arc_table_clean, link_graph.ARC_TABLE_CLEAN_SQL),
    (link_graph.reciprocal_links, link_graph.RECIPROCAL_LINKS_SQL),
    (link_graph.top_linked_nodes, link_graph.TOP_LINKED_NODES_SQL),
    (link_graph.daily_link_counts, link_graph.DAILY_LINK_COUNTS_SQL),
    (link_graph.link_graph_source_distances, link_graph.LINK_GRAPH_SOURCE_DISTANCES_SQL),
    (link_graph.weakly_connected_components, link_graph.WEAKLY_CONNECTED_COMPONENTS_SQL),
    (link_graph.graph_file_export, link_graph.GRAPH_FILE_EXPORT_SQL),
]


def normal(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, list):
        return tuple(normal(v) for v in value)
    return value


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, [tuple(normal(v) for v in row) for row in result.fetchall()]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_equals_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    df = query(spark, folder)
    names, expected = duck(folder, sql)
    assert names == df.columns
    got = [tuple(normal(v) for v in row) for row in df.collect()]
    assert Counter(got) == Counter(expected)
