"""Communities are connected and about as dense as those of a search that moves one vertex at a time."""

import random
from collections import Counter, defaultdict

import pytest
from models import article_links, components, read_lines

from vertexloom.operators import communities
from vertexloom.operators.communities import dense_communities
from vertexloom.session import stash


def modularity(pairs, community):
    m, degree, inside = len(pairs), Counter(), 0
    for a, b in pairs:
        degree[community[a]] += 1
        degree[community[b]] += 1
        inside += community[a] == community[b]
    return inside / m - sum(d * d for d in degree.values()) / (2 * m) ** 2


def one_by_one(pairs, seed=0):
    """Move single vertices, then whole communities, each to where the modularity rises most."""
    weights, ends = defaultdict(Counter), 2 * len(pairs)
    for a, b in pairs:
        weights[a][b] += 1
        weights[b][a] += 1
    whole = {v: v for v in weights}
    while True:
        degree = {v: sum(near.values()) for v, near in weights.items()}
        community, total, order = {v: v for v in weights}, Counter(degree), sorted(weights)
        random.Random(seed).shuffle(order)
        moved, again = False, True
        while again:
            again = False
            for v in order:
                own, near = community[v], Counter()
                for u, weight in weights[v].items():
                    if u != v:
                        near[community[u]] += weight
                total[own] -= degree[v]
                value = {c: near[c] - degree[v] * total[c] / ends for c in [own, *near]}
                best = max(value, key=value.get)
                if value[best] > value[own] + 1e-9:
                    community[v], again, moved = best, True, True
                total[community[v]] += degree[v]
        whole = {v: community[c] for v, c in whole.items()}
        if not moved:
            return whole
        merged = defaultdict(Counter)
        for v, near in weights.items():
            for u, weight in near.items():
                merged[community[v]][community[u]] += weight
        weights = merged


def check(pairs, community, share=0.9):
    inside = [(a, b) for a, b in pairs if community[a] == community[b]]
    assert community == components(list(community), inside)  # connected, and named by the smallest
    found, plain = modularity(pairs, community), max(modularity(pairs, one_by_one(pairs, seed)) for seed in range(3))
    assert found >= share * plain, (found, plain)


def planted(draw):
    """Twelve groups with many links inside, and a hub that links to half of all."""
    pairs = {tuple(sorted(draw.sample(range(g * 20, g * 20 + 20), 2))) for g in range(12) for _ in range(70)}
    pairs |= {tuple(sorted(draw.sample(range(240), 2))) for _ in range(150)}
    return pairs | {(v, 999) for v in range(0, 240, 2)}


def ring_and_star(draw):
    return {(v, v + 1) for v in range(60)} | {(0, 60)} | {(100, v) for v in range(101, 180)}


@pytest.mark.parametrize("graph", [planted, ring_and_star])
def test_dense_communities(spark, graph):
    pairs = graph(random.Random(5))
    found = dense_communities(spark.createDataFrame(sorted(pairs), "a long, b long")).collect()
    assert len(found) == len({v for pair in pairs for v in pair})
    check(pairs, {r.id: r.community for r in found})


def test_no_pairs(spark):
    assert dense_communities(spark.createDataFrame([], "a string, b string")).collect() == []
