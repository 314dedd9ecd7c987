"""Queries that look at a ranking run from other sides agree with plain Python models."""

import math
from collections import Counter, defaultdict

import pytest

import models
from vertexloom.plans import articles, jobs, link_graph

HUB = articles.DEFAULT_HUB_TITLE


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)


@pytest.fixture(scope="module")
def dump(small):
    lines = models.read_lines(small, "dump_lines")
    links = {t: found for t, (found, _) in models.article_links(lines).items()}
    return len(lines), links, models.ranks(list(links), links, float(len(lines)))


@pytest.fixture(scope="module")
def graph(small):
    nodes, arcs = models.read_rows(small, "link_nodes"), models.read_rows(small, "link_arcs")
    links = {r["node_id"]: [] for r in nodes}
    for arc in arcs:
        if arc["dst_id"] is not None and arc["src_id"] in links:
            links[arc["src_id"]].append(arc["dst_id"])
    return nodes, arcs, links


def hops_from(start, links):
    found, edge = {start: 0}, [start]
    while edge:
        edge = [d for d in dict.fromkeys(d for s in edge for d in links[s]) if d in links and d not in found]
        found |= {d: max(found.values()) + 1 for d in edge}
    return found


def test_first_messages(spark, small, dump):
    n, links, _ = dump
    got = {(r.src, r.dst): (r.messages, r.value, r.known) for r in articles.first_step_messages(spark, small).collect()}
    expected = {(s, d): (c, s, d in links) for s, out in links.items() for d, c in Counter(out).items()}
    assert set(got) == set(expected)
    for key, (messages, src, known) in expected.items():
        assert got[key][0] == messages and got[key][2] == known and close(got[key][1], 1 / n / len(links[src]))


def test_rank_mass_and_leaderboard(spark, small, dump):
    n, links, ranks = dump
    mass = articles.rank_mass_summary(spark, small).collect()[0]
    lost = sum(d not in links for out in links.values() for d in out)
    assert (mass.n_lines, mass.vertices, mass.linkless, mass.lost_links) == (n, len(links), sum(not out for out in links.values()), lost)
    assert close(mass.total_rank, sum(ranks.values()))
    top = articles.top_ranked_articles(spark, small, k=7).collect()
    assert [r.position for r in top] == list(range(1, 8))
    assert all(close(r.rank, best) for r, best in zip(top, sorted(ranks.values(), reverse=True)))
    assert all(close(r.rank, ranks[r.title]) for r in top)
    high = {r.title for r in articles.high_rank_articles(spark, small).collect()}
    assert high == {t for t, rank in ranks.items() if rank >= 1.5 / n}


def test_hops_and_rank_near_the_hub(spark, small, dump):
    _, links, ranks = dump
    hops = hops_from(HUB, links)
    assert {r.title: r.hops for r in articles.article_hops_from_title(spark, small).collect()} == {t: hops.get(t) for t in links}
    by_hops = defaultdict(list)
    for title in links:
        by_hops[hops.get(title)].append(ranks[title])
    near = {r.hops: r for r in articles.rank_near_hub(spark, small).collect()}
    assert set(near) == set(by_hops)
    for count, held in by_hops.items():
        assert near[count].articles == len(held) and close(near[count].rank_sum, sum(held)) and close(near[count].max_rank, max(held))


def test_resumed_run_and_estimated_targets(spark, small, dump):
    _, links, ranks = dump
    resumed = {r["title"]: r["rank"] for r in jobs.rank_run_resumed(spark, small).collect()}
    assert set(resumed) == set(ranks) and all(close(resumed[t], ranks[t]) for t in ranks)
    row = articles.approx_distinct_link_targets(spark, small).collect()[0]
    exact = len({d for out in links.values() for d in out})
    assert row.articles == len(links) and abs(row.targets - exact) <= 0.05 * exact


def test_link_graph_rank_until_quiet_and_by_namespace(spark, small, graph):
    nodes, _, links = graph
    quiet, _, last = models.ranks_vote_to_halt(list(links), links, float(len(links)))
    got = link_graph.link_graph_rank_until_quiet(spark, small).collect()
    assert all(close(r["rank"], quiet[r.node_id]) for r in got) and len(got) == len(links)
    ranks, spaces = models.ranks(list(links), links, float(len(links))), defaultdict(list)
    for row in nodes:
        spaces[row["ns"]].append(ranks[row["node_id"]])
    found = {r.ns: r for r in link_graph.link_graph_rank_by_namespace(spark, small).collect()}
    assert set(found) == set(spaces)
    assert all(found[ns].nodes == len(held) and close(found[ns].rank_sum, sum(held)) for ns, held in spaces.items())
    report = {r.node_id for r in link_graph.link_graph_rank_report(spark, small).collect()}
    assert report == {i for i, rank in ranks.items() if rank >= 1.5 / len(links)}


def test_in_degree_quantiles(spark, small, graph):
    _, arcs, links = graph
    counts = Counter(a["dst_id"] for a in arcs)
    degrees = sorted(counts[i] for i in links)
    for row in link_graph.approx_in_degree_quantiles(spark, small).collect():
        low, high = (degrees[min(len(degrees) - 1, max(0, int((row.p + e) * len(degrees))))] for e in (-0.011, 0.011))
        assert low <= row.in_degree <= high
