from collections import Counter

import pytest

import models
from vertexloom.plans import graph_files


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_graph_file_tables(spark, folder):
    lines = models.read_lines(folder, "graph_lines")
    vertices, edges, starts, kinds, rejected, start_lines = models.graph_model(lines)
    assert {r.kind: r.lines for r in graph_files.graph_line_kinds(spark, folder).collect()} == kinds
    assert {r.id: r.lines for r in graph_files.graph_file_vertices(spark, folder).collect()} == vertices
    got_edges = {(r.src, r.dst, r.weight): (r.copies, r.dst_declared) for r in graph_files.graph_file_edges(spark, folder).collect()}
    assert got_edges == {e: (c, e[1] in vertices) for e, c in Counter(edges).items()}
    got_starts = {r.id: (r.start, r.lines) for r in graph_files.graph_file_starts(spark, folder).collect()}
    assert got_starts == {k: (v, start_lines[k]) for k, v in starts.items()}
    assert Counter((r.line, r.bad_value) for r in graph_files.graph_rejected_lines(spark, folder).collect()) == Counter(rejected)
    counts = graph_files.graph_counts(spark, folder).collect()[0].asDict()
    assert counts == {
        "vertices": len(vertices),
        "edges": len(edges),
        "starts": kinds.get("start", 0),
        "rejected": len(rejected),
        "dangling_edges": sum(1 for e in edges if e[1] not in vertices),
    }
    adj = {r.id: [(e.dst, e.weight) for e in r.edges] for r in graph_files.graph_adjacency_lists(spark, folder).collect()}
    want = {v: [] for v in vertices}
    for s, d, w in edges:
        want[s].append((d, w))
    assert adj == {v: sorted(x, key=lambda e: (e[0].encode("utf-8"), e[1])) for v, x in want.items()}
    load = {r.id: (r.out_edges, r.start) for r in graph_files.graph_file_load(spark, folder).collect()}
    assert load == {v: (len(want[v]), starts.get(v)) for v in vertices}


def test_distances_match_model(spark, folder):
    lines = models.read_lines(folder, "graph_lines")
    vertices, edges, starts, *_ = models.graph_model(lines)
    assert all(w >= 0 for _, _, w in edges)
    expected = models.least_distances(vertices, edges, starts)
    report = {r.id: (r.dist, r.report) for r in graph_files.shortest_distance_report(spark, folder).collect()}
    assert report == {v: (d, f"{v}\t{'inf' if d is None else d}") for v, d in expected.items()}
    capped = {r.id: r.dist for r in graph_files.shortest_distances_max_hops(spark, folder).collect()}
    assert capped == models.least_distances(vertices, edges, starts, max_hops=10)
    hist = {r.dist: r.vertices for r in graph_files.distance_histogram(spark, folder).collect()}
    assert hist == dict(Counter(expected.values()))


def test_hop_counts(spark, small):
    lines = models.read_lines(small, "graph_lines")
    vertices, edges, starts, *_ = models.graph_model(lines)
    unit = [(s, d, 1) for s, d, _ in edges]
    expected = models.least_distances(vertices, unit, {v: 0 for v in starts})
    assert {r.id: r.hops for r in graph_files.hop_counts(spark, small).collect()} == expected


def test_distance_history(spark, small):
    lines = models.read_lines(small, "graph_lines")
    vertices, edges, starts, *_ = models.graph_model(lines)
    hist = graph_files.distance_superstep_history(spark, small).orderBy("step").collect()
    assert hist[-1].messages_sent == 0 and all(r.messages_sent > 0 for r in hist[:-1])
    assert hist[0].improved == len([v for v in starts if v in vertices])
    out_lines = Counter(s for s, _, _ in edges)
    assert hist[0].messages_sent == sum(out_lines[v] for v in starts)
