"""User programs: pandas and struct programs equal the column programs they restate."""

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from models import read_rows
from vertexloom.operators import superstep as ss
from vertexloom.plans import link_graph, programs


def test_python_program_equals_column_program(spark, small):
    a = {r.node_id: r.dist for r in programs.python_vertex_program(spark, small).collect()}
    b = {r.node_id: r.dist for r in link_graph.link_graph_source_distances(spark, small).collect()}
    assert a == b


def test_struct_program_distances_and_paths(spark, small):
    tree = {r.node_id: (r.dist, r.via, list(r.path) if r.path is not None else None)
            for r in programs.struct_payload_program(spark, small).collect()}
    dist = {r.node_id: r.dist for r in link_graph.link_graph_source_distances(spark, small).collect()}
    assert {k: v[0] for k, v in tree.items()} == dist
    for node, (d, via, path) in tree.items():
        if d is not None and via is not None:
            assert path[-1] == via and tree[via][0] is not None


def test_python_combiner_equals_builtin(spark, odd):
    got = {r.node_id: (r.messages, r.total, r.largest, r.has_mail) for r in programs.python_combiner(spark, odd).collect()}
    arcs = link_graph.arcs(spark, odd).where(F.col("dst_id").isNotNull() & F.col("weight").isNotNull())
    agg = {r.dst_id: (r.n, r.t, r.m) for r in arcs.groupBy("dst_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("t"), F.max("weight").alias("m")).collect()}
    for node, (n, t, m, mail) in got.items():
        if node in agg:
            assert (n, t, m, mail) == (*agg[node], True)
        else:
            assert (n, t, m, mail) == (0, 0, None, False)


def regions(ids, edges, starts):
    """Nearest start of each node by plain relaxation, and the number of nodes that each start leads."""
    best = {n: (starts[n], n) for n in ids if n in starts}
    changed = True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if src in best and dst in ids:
                new = (best[src][0] + weight, best[src][1])
                if dst not in best or new < best[dst]:
                    best[dst], changed = new, True
    led = Counter(source for _, source in best.values())
    return {n: (*best.get(n, (None, None)), led[n]) for n in ids}


def test_regions_of_large_ids_and_distances(spark):
    big = 2**53 + 1
    ids = [big + i for i in range(8)] + [5]
    edges = [(big + i, big + i + 1, 1 + i % 2) for i in range(6)] + [(big + 6, big + 2, 0), (big, big, 3), (big, big + 1, 1), (big + 4, 99, 1)]
    starts = {big: big, big + 5: big, 77: 0}
    got = programs.start_regions(
        spark.createDataFrame([(i,) for i in ids], "id long"),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
        spark.createDataFrame(list(starts.items()), "id long, start long"),
    )
    assert {r.node_id: (r.dist, r.source_id, r.members) for r in got.collect()} == regions(ids, edges, starts)


def test_regions_of_the_link_graph(spark, small):
    ids = {r["node_id"] for r in read_rows(small, "link_nodes")}
    edges = [(r["src_id"], r["dst_id"], r["weight"]) for r in read_rows(small, "link_arcs") if None not in (r["dst_id"], r["weight"])]
    starts = {}
    for r in read_rows(small, "source_nodes"):
        starts[r["node_id"]] = min(r["start_dist"], starts.get(r["node_id"], r["start_dist"]))
    got = programs.python_vertex_program(spark, small)
    assert {r.node_id: (r.dist, r.source_id, r.members) for r in got.collect()} == regions(ids, edges, starts)


def links_past_redirects(nodes, arcs):
    """Links between pages, each redirect followed one step at a time."""
    redirect = {n: bool(r) for n, r in nodes}
    latest = {}
    for src, dst, seen in arcs:
        if dst is not None and (src not in latest or (seen, -dst) > latest[src]):
            latest[src] = (seen, -dst)

    def final(node):
        met = set()
        while redirect.get(node) and node not in met and node in latest:
            met.add(node)
            node = -latest[node][1]
        return node if redirect.get(node) is False else None

    found = defaultdict(lambda: [0, 0])
    for src, dst, _ in arcs:
        if redirect.get(src) is False and dst is not None and final(dst) is not None:
            found[src, final(dst)][0] += 1
            found[src, final(dst)][1] += redirect[dst]
    return {key: tuple(counts) for key, counts in found.items()}


def test_links_bypass_chains_and_loops_of_redirects(spark):
    b = 2**53
    nodes = [(b + 1, None), (b + 3, False), *[(i, True) for i in range(10, 20)], (30, True), (31, True), (32, True), (40, True), (41, True)]
    chain = [(i, i + 1) for i in range(10, 19)] + [(19, b + 3)]
    # 30 and 31 form a loop, 32 leads nowhere, 40 to an unknown node, 41 into the loop.
    pairs = chain + [(30, 31), (31, 30), (32, None), (40, 999), (41, 30)]
    pairs += [(b + 1, 10), (b + 1, 10), (b + 1, 15), (b + 1, b + 3), (b + 3, 12), (b + 1, 41), (b + 1, 32), (b + 1, 40), (888, b + 3), (b + 1, None)]
    arcs = [(src, dst, i) for i, (src, dst) in enumerate(pairs)] + [(10, b + 1, -1)]
    got = programs.bypass_redirects(
        spark.createDataFrame(nodes, "node_id long, redirect boolean").selectExpr("node_id", "struct(redirect) props"),
        spark.createDataFrame(arcs, "src_id long, dst_id long, seen long").selectExpr("src_id", "dst_id", "timestamp_seconds(seen) seen_at"),
    )
    expected = links_past_redirects(nodes, arcs)
    assert expected == {(b + 1, b + 3): (4, 3), (b + 3, b + 3): (1, 1)}
    assert {(r.src_id, r.dst_id): (r.links, r.via_redirects) for r in got.collect()} == expected


def test_links_of_the_link_graph_bypass_redirects(spark, odd):
    nodes = {(r["node_id"], (r["props"] or {}).get("redirect")) for r in read_rows(odd, "link_nodes")}
    arcs = [(r["src_id"], r["dst_id"], r["seen_at"]) for r in read_rows(odd, "link_arcs")]
    got = programs.redirect_free_edges(spark, odd).collect()
    found = {(r.src_id, r.dst_id): (r.links, r.via_redirects) for r in got}
    assert len(found) == len(got) and found == links_past_redirects(nodes, arcs)


def test_a_run_takes_a_user_combiner_along_repeated_edges(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    program = ss.VertexProgram(
        state=["got"],
        combiner=programs.WEIGHT_SUMMARY,
        update=lambda step: {"got": F.col("inbox.total"), "active": F.lit(False)},
        send=lambda step: F.lit(step == 0),
        message=lambda step: F.col("weight"),
    )
    edges = spark.createDataFrame([(1, 2, 5)] * 11 + [(3, 2, 2**53 + 1)], "src long, dst long, weight long")
    state = ids.selectExpr("id", "cast(null as bigint) got", "false active")
    result = ss.run(state, edges, program, last_step=1)
    assert {r.id: r.got for r in result.vertices.collect()} == {1: 0, 2: 55 + 2**53 + 1, 3: 0}
    result.close()


def test_links_of_no_weight_give_a_tree(spark):
    ids = spark.createDataFrame([(1,), (10,), (20,)], "id long")
    edges = spark.createDataFrame([(10, 20, 1), (20, 1, 0), (1, 20, 0)], "src long, dst long, weight long")
    tree = programs.shortest_path_tree(ids, edges, spark.createDataFrame([(10, 0)], "id long, start long"))
    assert {r.node_id: (r.dist, r.via, r.path) for r in tree.collect()} == {
        10: (0, None, []), 20: (1, 10, [10]), 1: (1, 20, [10, 20]),
    }


def test_only_nodes_with_mail_are_worked_on():
    """A node without mail stays as it is, and its empty inbox is not read."""
    frame = pd.DataFrame({
        "id": [1, 2, 3], "dist": pd.array([5, None, None], "Int64"), "source": pd.array([9, None, None], "Int64"), "members": pd.array([4, 0, 0], "Int64"),
        "inbox": [None, None, {"dist": 7, "source": 8, "members": 1}], "has_mail": [False, False, True],
    })
    got = programs.region_update(frame, 3)
    assert [None if d is pd.NA else d for d in got["dist"]] == [5, None, 7]
    assert list(got["members"]) == [4, 0, 1] and list(got["changed"]) == [False, False, True]
    assert [[m["dst"] for m in told] for told in got["told"]] == [[], [], [8]]
