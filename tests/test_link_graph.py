from collections import Counter

import models
from vertexloom.plans import link_graph


def test_source_distances_and_components(spark, small):
    nodes = models.read_rows(small, "link_nodes")
    arcs = models.read_rows(small, "link_arcs")
    sources = models.read_rows(small, "source_nodes")
    ids = {r["node_id"] for r in nodes}
    edges = [(a["src_id"], a["dst_id"], a["weight"]) for a in arcs if a["dst_id"] is not None and a["weight"] is not None]
    starts: dict = {}
    for s in sources:
        starts[s["node_id"]] = min(starts.get(s["node_id"], s["start_dist"]), s["start_dist"])
    expected = models.least_distances(ids, edges, starts)
    got = {r.node_id: r.dist for r in link_graph.link_graph_source_distances(spark, small).collect()}
    assert got == expected
    pairs = [(a["src_id"], a["dst_id"]) for a in arcs if a["dst_id"] is not None]
    comp = {r.node_id: r.component for r in link_graph.weakly_connected_components(spark, small).collect()}
    assert comp == models.components(ids, pairs)
    sizes = {r.component: r.size for r in link_graph.component_sizes(spark, small).collect()}
    assert sizes == dict(Counter(comp.values()))


def test_one_round_views(spark, odd):
    nodes = models.read_rows(odd, "link_nodes")
    arcs = models.read_rows(odd, "link_arcs")
    ids = {r["node_id"] for r in nodes}
    weights: dict = {}
    for a in arcs:
        if a["dst_id"] is not None and a["weight"] is not None:
            weights.setdefault(a["dst_id"], []).append(a["weight"])
    got = {r.node_id: (r.inbox, r.has_mail) for r in link_graph.message_delivery(spark, odd).collect()}
    assert got == {i: (sum(weights.get(i, [])), i in weights) for i in ids}
    got = {r.node_id: r.min_weight for r in link_graph.min_inbound_weight(spark, odd).collect()}
    assert got == {i: min(weights[i]) if i in weights else None for i in ids}
    anchors: dict = {i: [] for i in ids}
    for a in arcs:
        if a["dst_id"] in anchors and a["anchor"] is not None:
            anchors[a["dst_id"]].append(a["anchor"])
    got = {r.node_id: list(r.anchors) for r in link_graph.inbound_anchor_lists(spark, odd).collect()}
    assert got == {i: sorted(v, key=lambda s: s.encode("utf-8")) for i, v in anchors.items()}
    out = Counter(a["src_id"] for a in arcs if a["dst_id"] is not None)
    distinct = {i: len({a["dst_id"] for a in arcs if a["src_id"] == i and a["dst_id"] is not None}) for i in ids}
    got = {r.node_id: (r.out_degree, r.distinct_targets) for r in link_graph.arc_out_degrees(spark, odd).collect()}
    assert got == {i: (out.get(i, 0), distinct[i]) for i in ids}


def test_reciprocal_and_clean(spark, odd):
    arcs = models.read_rows(odd, "link_arcs")
    pairs = Counter((a["src_id"], a["dst_id"]) for a in arcs if a["dst_id"] is not None and a["src_id"] != a["dst_id"])
    expected = {(a, b): (n, pairs[(b, a)]) for (a, b), n in pairs.items() if a < b and (b, a) in pairs}
    got = {(r.a, r.b): (r.a_to_b, r.b_to_a) for r in link_graph.reciprocal_links(spark, odd).collect()}
    assert got == expected
    clean = {(r.src_id, r.dst_id): r.arcs for r in link_graph.arc_table_clean(spark, odd).collect()}
    assert clean == dict(Counter((a["src_id"], a["dst_id"]) for a in arcs if a["dst_id"] is not None))


def test_top_linked_and_heavy(spark, odd):
    nodes = models.read_rows(odd, "link_nodes")
    arcs = models.read_rows(odd, "link_arcs")
    indeg = Counter(a["dst_id"] for a in arcs if a["dst_id"] is not None)
    ranked = sorted(((indeg.get(n["node_id"], 0), n["node_id"]) for n in nodes), key=lambda x: (-x[0], x[1]))[:20]
    got = [(r.position, r.node_id, r.in_degree) for r in link_graph.top_linked_nodes(spark, odd).orderBy("position").collect()]
    assert got == [(i + 1, node, d) for i, (d, node) in enumerate(ranked)]
    n = sum(indeg.values())
    heavy = {r.dst_id: r.links for r in link_graph.heavy_link_targets(spark, odd).collect()}
    assert all(indeg[d] >= 0.005 * n for d in heavy)
    assert all(d in heavy for d, c in indeg.items() if c >= 0.01 * n)


def test_arc_checks(spark, small):
    arcs = models.read_rows(small, "link_arcs")
    row = link_graph.arc_checks(spark, small).collect()[0]
    assert row.any_self_loop == any(a["dst_id"] == a["src_id"] for a in arcs)
    assert row.all_weights_valid == all(a["weight"] is not None and a["weight"] >= 0 for a in arcs)


def test_graph_file_export_round_trip(spark, small, scratch):
    from vertexloom.plans import graph_files
    from vertexloom.sources import graph_file as gf

    lines = link_graph.graph_file_export(spark, small)
    out = f"{scratch}/graph"
    link_graph.write_graph_file(lines, out)
    back = gf.graph_file(gf.read_graph_text(spark, out))
    declared = {r.id for r in back.vertices.collect()}
    nodes = models.read_rows(small, "link_nodes")
    assert {str(n["node_id"]) for n in nodes} <= declared
    assert back.rejected.count() == 0
    assert graph_files is not None
