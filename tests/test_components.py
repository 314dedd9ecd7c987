"""Components by contraction against plain union-find, on chains, stars and random graphs."""

import random

from vertexloom.operators import components as module
from vertexloom.operators.components import connected_components


def smallest_reachable(pairs):
    root = {v: v for pair in pairs for v in pair}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {v: find(v) for v in root}


def components(spark, pairs):
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    return {r.id: r.component for r in found.collect()}


def test_chain_star_and_random_links(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(300)]
    star = [(5000, 1000 + i) for i in range(50)]
    loose = [(draw.randrange(2000, 2200), draw.randrange(2000, 2200)) for _ in range(90)]
    pairs = chain + star + [p for p in loose if p[0] != p[1]]
    assert components(spark, pairs) == smallest_reachable(pairs)


def test_an_ordered_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    stash = module.stash
    monkeypatch.setattr(module, "stash", lambda df, purpose: written.append(purpose) or stash(df, purpose))
    assert components(spark, [(i, i + 1) for i in range(999)]) == dict.fromkeys(range(1000), 0)
    assert written.count("links") <= 15


def test_loops_nulls_and_no_links_add_nothing(spark):
    assert components(spark, [(1, 1), (None, 2), (3, None)]) == {}
