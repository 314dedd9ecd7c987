"""Edges that change between supersteps, and steps that read only some of them."""

import random
from collections import Counter

from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import sum_of
from vertexloom.plans import distances


def changes_edges(vertex, step):
    """Two of 50 vertices change their edges in a step, in step 5 all do."""
    return (vertex + step) % 25 == 0 or step == 5


def rewiring_program():
    """Every vertex sends its id along all edges; some then lead theirs elsewhere and drop every fifth."""
    return ss.VertexProgram(
        state=["total"],
        combiner=sum_of(0),
        update=lambda step: {"total": F.col("total") + F.col(ss.INBOX), "active": F.lit(False)},
        send=lambda step: F.lit(True),
        message=lambda step: F.col("id") + F.col("label"),
        rewires=lambda step: ((F.col("id") + step) % 25 == 0) | F.lit(step == 5),
        new_edges=lambda step: F.when(F.col("dst") % 5 == 0, F.array()).otherwise(
            F.array(F.struct(((F.col("dst") * 3 + step) % 50).alias("dst"), (F.col("label") + 1).alias("label")))
        ),
    )


def run_plainly(edges, last_step):
    totals, mail = Counter(), Counter()
    for step in range(last_step + 1):
        totals.update(mail)
        mail = Counter()
        for src, dst, label in edges:
            mail[dst] += src + label
        edges = [
            (src, (dst * 3 + step) % 50, label + 1) if changes_edges(src, step) else (src, dst, label)
            for src, dst, label in edges
            if not (changes_edges(src, step) and dst % 5 == 0)
        ]
    return totals, Counter(edges)


def test_edges_replaced_over_many_steps(spark, monkeypatch):
    monkeypatch.setattr(ss, "MAX_CHANGES", 2)
    draw = random.Random(3)
    # Vertex 0 has most edges, which are split over several parts; some edges start at no vertex.
    edges = [(0 if draw.random() < 0.5 else draw.randrange(60), draw.randrange(50), draw.randrange(3)) for _ in range(600)]
    vertices = spark.range(50).select("id", F.lit(0).cast("bigint").alias("total"), F.lit(False).alias("active"))
    table = spark.createDataFrame(edges, "src long, dst long, label long")
    for last_step in (4, 7):
        result = ss.run(vertices, table, rewiring_program(), last_step=last_step, keep_edges=True, edge_chunk=40, num_partitions=4)
        inside = [edge for edge in edges if edge[0] < 50]
        totals, left = run_plainly(inside, last_step)
        assert {r["id"]: r["total"] for r in result.vertices.collect()} == {i: totals[i] for i in range(50)}
        found = Counter()
        for r in result.edges.where("src < 50").collect():
            found[r["src"], r["dst"], r["label"]] += r[ss.COPIES]
        assert found == left
        result.close()


def test_only_replaced_edges_are_written(spark):
    vertices = spark.range(1000).select("id", F.lit(0).cast("bigint").alias("total"), F.lit(False).alias("active"))
    edges = spark.range(20_000).select((F.col("id") % 1000).alias("src"), (F.col("id") % 997).alias("dst"), F.lit(0).cast("bigint").alias("label"))
    program = rewiring_program()
    program.rewires = lambda step: F.col("id") % 100 == 1
    program.new_edges = lambda step: F.array(F.struct("dst", (F.col("label") + 1).alias("label")))
    result = ss.run(vertices, edges, program, last_step=0, keep_edges=True, num_partitions=4)
    assert spark.table(f"{result.store.prefix}_edges_0").agg(F.sum(ss.COPIES)).first()[0] == 200
    assert result.edges.agg(F.sum(ss.COPIES), F.sum(F.col("label") * F.col(ss.COPIES))).first()[:] == (20_000, 200)
    result.close()


def rows_scanned(df):
    """Rows that the file scans of ``df`` handed on, the largest scan's."""
    df._jdf.collectToPython()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return max(s.metrics().apply("numOutputRows").value() for s in scans if s.metrics().contains("numOutputRows"))


def test_few_senders_read_few_edges(spark):
    edges = spark.range(3_000_000).select((F.col("id") % 300_000).alias("src"), F.col("id").alias("dst"))
    store = ss.TableStore(spark)
    prepared = ss.prepare_edges(edges, num_partitions=2, store=store)
    senders = ss.with_degrees(spark.createDataFrame([(i * 30_000,) for i in range(10)], "id long"), prepared)
    program = ss.VertexProgram(
        state=[], combiner=sum_of(0), update=None, send=lambda step: F.lit(True), message=lambda step: F.col("id")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        all_read = ss.send_messages(senders, prepared, program, 0)
        few_read = ss.send_messages(senders, prepared, program, 0, only=[i * 30_000 for i in range(10)])
        assert few_read.count() == all_read.count() == 100
        assert rows_scanned(all_read) == 3_000_000
        assert rows_scanned(few_read) < 600_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        store.drop_all()


def test_distances_are_the_same_when_steps_skip_edges(spark, monkeypatch):
    draw = random.Random(8)
    edges = [(f"v{draw.randrange(80)}", f"v{draw.randrange(80)}", draw.randrange(1, 9)) for _ in range(150)]
    vertices = spark.createDataFrame([(f"v{i}",) for i in range(80)], "id string")
    table = spark.createDataFrame(edges, "src string, dst string, weight long")
    starts = spark.createDataFrame([("v1", 0)], "id string, start long")
    found = []
    for least in (ss.QUICKLY_READ_EDGES, 0):
        monkeypatch.setattr(ss, "QUICKLY_READ_EDGES", least)
        result = distances.shortest_distances(vertices, table, starts)
        found.append(({r["id"]: r["dist"] for r in result.vertices.collect()}, result.last_step))
        result.close()
    assert found[0] == found[1] and len({d for d in found[0][0].values()}) > 5
