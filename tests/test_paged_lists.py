"""Lists in pages hold every value of a key, and no page is longer than asked."""

from collections import defaultdict

from vertexloom.operators.relational import paged_lists
from vertexloom.plans import articles, graph_files, link_graph


def joined(rows, sort=sorted):
    found, pages = defaultdict(list), set()
    for key, page, values in rows:
        assert (key, page) not in pages
        pages.add((key, page))
        found[key] += values
    return {key: sort(values) for key, values in found.items()}


def test_a_repeated_value_fills_many_pages(spark):
    rows = [("hub", 7)] * 95 + [("hub", i) for i in range(40)] + [("few", 2), ("few", 1), ("none", None), (None, 3), ("unknown", 4)]
    keys = spark.createDataFrame([("hub",), ("few",), ("none",)], "id string")
    got = paged_lists(keys, spark.createDataFrame(rows, "id string, value long"), page_size=10).collect()
    assert all(len(r["values"]) <= 10 and r["values"] == sorted(r["values"]) for r in got)
    assert joined(got) == {"hub": sorted([7] * 95 + list(range(40))), "few": [1, 2], "none": []}


def test_pages_hold_what_the_whole_lists_hold(spark, small, odd):
    inboxes = {r[0]: r[1] for r in articles.first_step_inbox_lists(spark, small).collect()}
    assert joined(articles.first_step_inbox_pages(spark, small).collect()) == inboxes
    anchors = {r[0]: sorted(r[1]) for r in link_graph.inbound_anchor_lists(spark, odd).collect()}
    assert joined(link_graph.inbound_anchor_pages(spark, odd).collect()) == anchors
    edges = {r[0]: sorted(r[1]) for r in graph_files.graph_adjacency_lists(spark, small).collect()}
    assert joined(graph_files.graph_adjacency_pages(spark, small).collect()) == edges
