import math

import pytest
from pyspark.sql import functions as F

import models
from vertexloom.plans import articles, link_graph


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)


@pytest.fixture(scope="module")
def dump_model(small):
    lines = models.read_lines(small, "dump_lines")
    links = {t: l for t, (l, _) in models.article_links(lines).items()}
    return lines, links


def test_article_rank_matches_model(spark, small, dump_model):
    lines, links = dump_model
    expected = models.ranks(list(links), links, float(len(lines)))
    got = {r.title: r.rank for r in articles.article_rank(spark, small).collect()}
    assert set(got) == set(expected)
    assert all(close(got[t], expected[t]) for t in got)


def test_whole_inbox_equals_combined(spark, small):
    a = {r.title: r.rank for r in articles.article_rank(spark, small).collect()}
    b = {r.title: r.rank for r in articles.article_rank_list_inbox(spark, small).collect()}
    assert set(a) == set(b) and all(close(a[t], b[t]) for t in a)


def test_whole_inbox_with_tiny_pages_equals_combined(spark, small):
    graph = articles.link_graph_of(articles.dump_lines(spark, small))
    from vertexloom.plans import pagerank

    a = {r.id: r.rank for r in pagerank.pagerank(graph.vertices, graph.edges, n=float(graph.n_lines)).vertices.collect()}
    program_pages = pagerank.rank_program(float(graph.n_lines), whole_inbox=True, page_size=2)
    from vertexloom.operators import superstep as ss

    state = pagerank.initial_ranks(graph.vertices, float(graph.n_lines))
    b = {r.id: r.rank for r in ss.run(state, graph.edges, program_pages).vertices.collect()}
    assert all(close(a[t], b[t]) for t in a)


def test_vote_to_halt_matches_model(spark, small, dump_model):
    lines, links = dump_model
    rank, halted, _ = models.ranks_vote_to_halt(list(links), links, float(len(lines)))
    got = {r.title: (r.rank, r.halted_step) for r in articles.article_rank_vote_to_halt(spark, small).collect()}
    assert set(got) == set(rank)
    for t, (r, h) in got.items():
        assert close(r, rank[t]) and h == halted[t]


def test_superstep_history(spark, small, dump_model):
    lines, links = dump_model
    n = float(len(lines))
    hist = {r.step: (r.messages_sent, r.active) for r in articles.rank_superstep_history(spark, small).collect()}
    assert sorted(hist) == list(range(11))
    sent = sum(len(v) for v in links.values())
    for step in range(10):
        assert hist[step] == (sent, len(links))
    expected = models.ranks(list(links), links, n, steps=10)
    before = models.ranks(list(links), links, n, steps=9)
    active = {t for t in links if not abs(expected[t] - before[t]) < 0.01 / n}
    assert hist[10] == (sum(len(links[t]) for t in active), len(active))


def test_first_step_views(spark, small, dump_model):
    lines, links = dump_model
    n = float(len(lines))
    inbox: dict = {}
    lists: dict = {t: [] for t in links}
    for src, out in links.items():
        for dst in out:
            if dst in links:
                v = 1.0 / n / len(out)
                inbox[dst] = inbox.get(dst, 0.0) + v
                lists[dst].append(v)
    got = {r.title: (r.inbox, r.has_mail) for r in articles.first_step_inbox(spark, small).collect()}
    assert set(got) == set(links)
    for t, (v, mail) in got.items():
        assert mail == (t in inbox) and close(v, inbox.get(t, 0.0))
    got_lists = {r.title: list(r.values) for r in articles.first_step_inbox_lists(spark, small).collect()}
    for t, vals in got_lists.items():
        want = sorted(lists[t])
        assert len(vals) == len(want) and all(close(a, b) for a, b in zip(vals, want))


def test_resumed_run_equals_unbroken(spark, small):
    from vertexloom.plans import pagerank

    graph = articles.link_graph_of(articles.dump_lines(spark, small))
    n = float(graph.n_lines)
    full = {r.id: r.rank for r in pagerank.pagerank(graph.vertices, graph.edges, n=n).vertices.collect()}
    first = pagerank.pagerank(graph.vertices, graph.edges, n=n, last_step=4, keep_edges=True)
    resumed = pagerank.pagerank(
        graph.vertices, graph.edges, n=n, state=first.vertices, messages=first.pending, first_step=5
    )
    got = {r.id: r.rank for r in resumed.vertices.collect()}
    assert all(close(got[t], full[t]) for t in full)


def test_link_graph_rank_matches_model(spark, small):
    nodes = models.read_rows(small, "link_nodes")
    arcs = models.read_rows(small, "link_arcs")
    ids = [r["node_id"] for r in nodes]
    idset = set(ids)
    links: dict = {i: [] for i in ids}
    for a in arcs:
        if a["dst_id"] is not None and a["src_id"] in idset:
            links[a["src_id"]].append(a["dst_id"])
    expected = models.ranks(ids, links, float(len(ids)))
    got = {r.node_id: r.rank for r in link_graph.link_graph_rank(spark, small).collect()}
    assert set(got) == idset and all(close(got[i], expected[i]) for i in ids)
    zero = {r.node_id: r.rank for r in link_graph.link_graph_rank_steps(spark, small, t=0).collect()}
    assert all(close(v, 1.0 / len(ids)) for v in zero.values())


def test_rank_is_independent_of_partitioning_and_salting(spark, small):
    from vertexloom.operators import superstep as ss
    from vertexloom.plans import pagerank

    graph = articles.link_graph_of(articles.dump_lines(spark, small))
    n = float(graph.n_lines)
    base = {r.id: r.rank for r in pagerank.pagerank(graph.vertices, graph.edges, n=n).vertices.collect()}
    state = pagerank.initial_ranks(graph.vertices, n)
    salted = ss.run(state, graph.edges, pagerank.rank_program(n), edge_chunk=2, num_partitions=3, edge_partitions=5)
    got = {r.id: r.rank for r in salted.vertices.collect()}
    assert all(close(got[t], base[t]) for t in base)


def test_rank_convergence_matches_model(spark, small, dump_model):
    lines, links = dump_model
    n = float(len(lines))
    got = {r.step: (r.total_change, r.max_change) for r in articles.rank_convergence(spark, small).collect()}
    assert sorted(got) == list(range(11))
    for step in range(1, 11):
        before = models.ranks(list(links), links, n, steps=step - 1)
        after = models.ranks(list(links), links, n, steps=step)
        deltas = [abs(after[t] - before[t]) for t in links]
        assert math.isclose(got[step][0], sum(deltas), rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(got[step][1], max(deltas), rel_tol=1e-9, abs_tol=1e-15)
    assert got[0] == (0.0, 0.0)
