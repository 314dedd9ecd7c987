"""Plan shape of one superstep: the stored edges and state are never re-shuffled,
and no Python runs in the rank or distance programs."""

from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.plans import distances, link_graph, pagerank


def one_step(spark, folder, program_for):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes, arcs = link_graph.nodes(spark, folder), link_graph.arcs(spark, folder)
        vertices = nodes.select(F.col("node_id").alias("id"))
        edges = arcs.where(F.col("dst_id").isNotNull() & F.col("weight").isNotNull()).select(
            F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight")
        program, state, weighted = program_for(vertices)
        store = ss.TableStore(spark)
        prep = ss.prepare_edges(
            edges if weighted else edges.select("src", "dst"), num_partitions=8, store=store
        )
        state = state.join(prep.degrees.withColumnRenamed("src", "id"), "id", "left").select(
            *state.columns, F.coalesce(F.col(ss.DEG), F.lit(0).cast("bigint")).alias(ss.DEG),
            F.coalesce(F.col(ss.SALTS), F.lit(1)).alias(ss.SALTS))
        stored = store.save(state.repartition(8, "id"), "s", 8, ["id"])
        msgs = ss.send_messages(stored, prep, program, 0)
        joined = ss.deliver(stored, ss.combine_messages(msgs, program.combiner), program.combiner)
        step = program.apply(joined, 1, list(ss._INTERNAL))
        return step._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def check(plan: str):
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "Exchange hashpartitioning(dst" in plan
    assert "Exchange hashpartitioning(id" in plan
    assert "Bucketed: true" in plan
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_rank_step_plan(spark, small):
    def rank(vertices):
        return pagerank.rank_program(100.0), pagerank.initial_ranks(vertices, 100.0), False

    check(one_step(spark, small, rank))


def test_distance_step_plan(spark, small):
    def dist(vertices):
        state = vertices.select("id", F.lit(0).cast("bigint").alias("dist"), F.lit(True).alias("changed"),
                                F.lit(False).alias("active"))
        return distances.distance_program(), state, True

    check(one_step(spark, small, dist))


def test_run_partitioning_overrides_session_default(spark, small):
    from vertexloom.session import shuffle_partitions

    def rank(vertices):
        return pagerank.rank_program(100.0), pagerank.initial_ranks(vertices, 100.0), False

    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        with shuffle_partitions(spark, 8):
            plan = one_step(spark, small, rank)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    check(plan)
