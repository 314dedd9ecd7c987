"""Random small multigraphs against the Python models, and plan growth over many steps."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import models
from vertexloom.plans import distances, pagerank

ids = st.integers(min_value=0, max_value=11)
edge_lists = st.lists(st.tuples(ids, ids, st.integers(min_value=0, max_value=9)), min_size=0, max_size=40)
vertex_sets = st.sets(st.integers(min_value=0, max_value=9), min_size=1, max_size=10)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(vertex_sets, edge_lists)
def test_pagerank_on_random_multigraphs(spark, vertices, edges):
    # Ids 10 and 11 are never vertices: edges to them are lost rank.
    v = spark.createDataFrame([(i,) for i in sorted(vertices)], "id bigint")
    sources = [(s, d) for s, d, _ in edges if s in vertices]
    e = spark.createDataFrame(sources, "src bigint, dst bigint")
    got = {r.id: r.rank for r in pagerank.pagerank(v, e).vertices.collect()}
    links = {i: [d for s, d in sources if s == i] for i in vertices}
    expected = models.ranks(sorted(vertices), links, float(len(vertices)))
    assert all(math.isclose(got[i], expected[i], rel_tol=1e-9, abs_tol=1e-15) for i in vertices)


@SETTINGS
@given(vertex_sets, edge_lists, st.dictionaries(ids, st.integers(min_value=0, max_value=5), max_size=3))
def test_distances_on_random_multigraphs(spark, vertices, edges, starts):
    v = spark.createDataFrame([(i,) for i in sorted(vertices)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    s = spark.createDataFrame(list(starts.items()), "id bigint, start bigint")
    got = {r.id: r.dist for r in distances.shortest_distances(v, e, s).vertices.collect()}
    assert got == models.least_distances(vertices, edges, starts)
    capped = {r.id: r.dist for r in distances.shortest_distances(v, e, s, max_hops=2).vertices.collect()}
    assert capped == models.least_distances(vertices, edges, starts, max_hops=2)


def test_step_time_stays_flat_over_fifty_steps(spark):
    """Each step reads a stored table, so the plan and the step time do not grow."""
    v = spark.createDataFrame([(i,) for i in range(50)], "id bigint")
    e = spark.createDataFrame([(i, (i * 7 + 3) % 50) for i in range(50)], "src bigint, dst bigint")
    result = pagerank.pagerank(v, e, last_step=50, collect_history=True)
    seconds = [r.seconds for r in result.history.orderBy("step").collect()]
    assert len(seconds) == 51
    early, late = sorted(seconds[1:11])[5], sorted(seconds[-10:])[5]
    assert late < 3 * early + 0.5
