"""Engine semantics on small graphs the tests build themselves."""

import random

import pytest
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import sum_of
from vertexloom.operators.relational import all_rows, any_row, asymmetric_group_of, exists, forall
from vertexloom.plans import distances, pagerank


def chain(spark, n=15):
    vertices = spark.createDataFrame([(str(i),) for i in range(n)], "id string")
    edges = spark.createDataFrame([(str(i), str(i + 1), 1) for i in range(n - 1)], "src string, dst string, weight bigint")
    return vertices, edges


def test_chain_until_quiet_and_capped(spark):
    vertices, edges = chain(spark)
    starts = spark.createDataFrame([("0", 0)], "id string, start bigint")
    full = distances.shortest_distances(vertices, edges, starts)
    assert {r.id: r.dist for r in full.vertices.collect()} == {str(i): i for i in range(15)}
    assert full.last_step == 14 and full.quiet
    capped = distances.shortest_distances(vertices, edges, starts, max_hops=10)
    got = {r.id: r.dist for r in capped.vertices.collect()}
    assert got == {str(i): (i if i <= 10 else None) for i in range(15)}


def counter_program():
    return ss.VertexProgram(
        state=["count"],
        combiner=sum_of(0),
        update=lambda step: {"count": F.col("count") + 1, "active": F.lit(False)},
    )


def test_inactive_vertices_still_run_every_step(spark):
    v = spark.createDataFrame([("a", 0, False)], "id string, count int, active boolean")
    assert ss.run(v, None, counter_program()).vertices.collect()[0]["count"] == 11
    late = ss.run(v, None, counter_program(), first_step=12)
    assert late.vertices.collect()[0]["count"] == 1 and late.last_step == 12


def test_unknown_targets_are_counted_then_dropped(spark):
    v = spark.createDataFrame([("a",), ("b",)], "id string")
    e = spark.createDataFrame([("a", "b", 1), ("a", "zz", 1)], "src string, dst string, weight bigint")
    starts = spark.createDataFrame([("a", 0)], "id string, start bigint")
    result = distances.shortest_distances(v, e, starts)
    assert sorted(r.id for r in result.vertices.collect()) == ["a", "b"]
    first = result.history.orderBy("step").collect()[0]
    assert first.messages_sent == 2


def test_duplicate_ids_fail(spark):
    v = spark.createDataFrame([("a", 0, True), ("a", 1, True)], "id string, count int, active boolean")
    with pytest.raises(ss.DuplicateVertexError):
        ss.run(v, None, counter_program())


def test_a_small_negative_cycle_ends_the_run_early(spark):
    """Among 3,000 vertices the run fails after tens of supersteps; negative weights alone do no harm."""
    from vertexloom.plans import distances

    draw = random.Random(1)
    links = [(draw.randrange(3000), draw.randrange(3000), draw.randrange(1, 9)) for _ in range(9000)]
    ids = spark.range(3010)
    starts = spark.createDataFrame([(0, 0), (1, None)], "id long, start long")
    cycle = [(0, 3001, 5), (3001, 3002, 4), (3002, 3003, -9), (3003, 3001, 4), (3003, 7, 1)]

    def run(more):
        edges = spark.createDataFrame([*links, *more], "src long, dst long, weight long")
        return distances.shortest_distances(ids, edges, starts).vertices

    with pytest.raises(distances.NegativeCycleError, match=r"300[123].*superstep (8|16|32)\)"):
        run(cycle)
    found = {r.id: r.dist for r in run([*cycle[:3], (3003, 3001, 5), (3003, 7, 1)]).where("id > 3000").collect()}
    assert [found[i] for i in (3001, 3002, 3003, 3004)] == [5, 9, 0, None]


def test_negative_cycle_hits_safety_limit(spark):
    v = spark.createDataFrame([("a",), ("b",)], "id string")
    e = spark.createDataFrame([("a", "b", 1), ("b", "a", -3)], "src string, dst string, weight bigint")
    starts = spark.createDataFrame([("a", 0)], "id string, start bigint")
    with pytest.raises(ss.NotQuietError):
        distances.shortest_distances(v, e, starts)


def test_overflow_is_an_error(spark):
    v = spark.createDataFrame([("a",), ("b",)], "id string")
    e = spark.createDataFrame([("a", "b", 2**62)], "src string, dst string, weight bigint")
    starts = spark.createDataFrame([("a", 2**62)], "id string, start bigint")
    with pytest.raises(Exception, match="overflow"):
        distances.shortest_distances(v, e, starts).vertices.collect()


def test_second_start_and_repeated_edges(spark):
    v = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    rows = [("a", "b", 14), ("a", "c", 9), ("a", "d", 7), ("b", "c", 2), ("b", "e", 9), ("c", "d", 10),
            ("c", "f", 11), ("d", "f", 15), ("e", "f", 6), ("g", "a", 1), ("g", "a", 1)]
    e = spark.createDataFrame(rows, "src string, dst string, weight bigint")
    one = spark.createDataFrame([("a", 0)], "id string, start bigint")
    got = {r.id: r.dist for r in distances.shortest_distances(v, e, one).vertices.collect()}
    assert got == {"a": 0, "b": 14, "c": 9, "d": 7, "e": 23, "f": 20, "g": None}
    two = spark.createDataFrame([("a", 0), ("e", 1), ("e", 4)], "id string, start bigint")
    got = {r.id: r.dist for r in distances.shortest_distances(v, e, two).vertices.collect()}
    assert got == {"a": 0, "b": 14, "c": 9, "d": 7, "e": 1, "f": 7, "g": None}


def test_exists_forall_on_empty_and_nulls(spark):
    empty = spark.createDataFrame([], "x int")
    row = empty.agg(exists(F.col("x") > 0).alias("e"), forall(F.col("x") > 0).alias("a")).collect()[0]
    assert (row.e, row.a) == (False, True)
    nulls = spark.createDataFrame([(None,), (1,)], "x int")
    assert any_row(nulls, F.col("x") > 0) and not all_rows(nulls, F.col("x") > 0)


def test_asymmetric_group(spark):
    ents = spark.createDataFrame([("k1", "E1"), ("k2", "E2")], "key string, name string")
    msgs = spark.createDataFrame([("k1", 2), ("k1", 3), ("k3", 7)], "key string, value int")
    got = {
        r.key: (r.entity.name if r.entity else None, r.has_entity, r.combined, r.messages)
        for r in asymmetric_group_of(ents, msgs, sum_of(0), count=True).collect()
    }
    assert got == {"k1": ("E1", True, 5, 2), "k2": ("E2", True, 0, 0), "k3": (None, False, 7, 1)}


def test_outbox_messages_to_any_id(spark):
    """A program that mails a fixed id through an outbox column, not along edges."""
    v = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0)], "id string, got bigint").withColumn("active", F.lit(True))
    outbox_type = "array<struct<dst:string,value:bigint>>"
    program = ss.VertexProgram(
        state=["got", "out"],
        combiner=sum_of(0),
        update=lambda step: {
            "got": F.col("got") + F.col(ss.INBOX),
            "out": F.array(F.struct(F.lit("c").alias("dst"), F.lit(1).cast("bigint").alias("value"))).cast(outbox_type),
            "active": F.lit(True),
        },
        outbox="out",
    )
    start = v.withColumn("out", F.array().cast(outbox_type))
    got = {r.id: r.got for r in ss.run(start, None, program, last_step=2).vertices.collect()}
    assert got == {"a": 0, "b": 0, "c": 6}


def test_asymmetric_group_picks_one_entity_deterministically(spark):
    ents = spark.createDataFrame([("k1", "Z"), ("k1", "A")], "key string, name string").repartition(2)
    msgs = spark.createDataFrame([("k1", 1)], "key string, value int")
    rows = asymmetric_group_of(ents, msgs, sum_of(0)).collect()
    assert len(rows) == 1 and rows[0].entity.name == "A" and rows[0].combined == 1


def test_a_finished_run_keeps_only_its_vertices(spark):
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    before = {t.name for t in spark.catalog.listTables()}
    result = pagerank.pagerank(ids, edges, last_step=2)
    stored = {t.name for t in spark.catalog.listTables()} - before
    assert len(stored) == 1 and result.vertices.count() == 2
    result.close()
    assert {t.name for t in spark.catalog.listTables()} == before
