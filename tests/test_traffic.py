"""Readers on shortest routes, counted route by route in plain Python."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from vertexloom.plans import traffic


def count_readers(ids, edges, starts):
    following = defaultdict(set)
    for src, dst in edges:
        if src in ids and dst in ids:
            following[src].add(dst)
    arriving, passing = dict.fromkeys(ids, 0), dict.fromkeys(ids, Fraction(0))
    for start in set(starts) & set(ids):
        routes, latest = {start: [(start,)]}, [start]
        while latest:
            found = defaultdict(list)
            for one in latest:
                for other in following[one] - routes.keys():
                    found[other] += [(*route, other) for route in routes[one]]
            routes |= found
            latest = list(found)
        for goal in routes.keys() - {start}:
            arriving[goal] += 1
            for route in routes[goal]:
                for inside in route[1:-1]:
                    passing[inside] += Fraction(1, len(routes[goal]))
    return {i: (arriving[i], float(passing[i])) for i in ids}


def check(found, expected):
    assert len(found) == len(expected)
    for id_, arriving, passing in found:
        assert (arriving, passing) == (expected[id_][0], pytest.approx(expected[id_][1], rel=1e-9)), id_


def test_readers_split_among_shortest_routes(spark):
    draw = random.Random(4)
    ids = [f"p{i}" for i in range(60)]
    edges = [(f"p{draw.randrange(50)}", f"p{draw.randrange(50)}") for _ in range(110)]
    # Repeated links, a loop, an unknown target, and layers with 3 x 3 x 3 routes.
    edges += edges[:20] + [("p1", "p1"), ("p1", "nowhere"), ("p0", "p50")]
    edges += [("p50", f"p{i}") for i in (51, 52, 53)] + [(f"p{a}", f"p{b}") for a in (51, 52, 53) for b in (54, 55, 56)]
    edges += [(f"p{a}", "p57") for a in (54, 55, 56)] + [("p57", "p58")]
    starts = ["p0", "p3", "p0", "unknown"]
    got = traffic.reading_traffic(
        spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(edges, "src string, dst string"), starts
    )
    check(got.collect(), count_readers(ids, edges, starts))


def test_no_starts_and_no_vertices(spark):
    vertices, edges = spark.createDataFrame([("a",)], "id string"), spark.createDataFrame([], "src string, dst string")
    assert [tuple(r) for r in traffic.reading_traffic(vertices, edges, []).collect()] == [("a", 0, 0.0)]
    assert [tuple(r) for r in traffic.reading_traffic(vertices, edges, ["a", "b"]).collect()] == [("a", 0, 0.0)]
    assert traffic.reading_traffic(vertices.where("false"), edges, ["a"]).collect() == []
