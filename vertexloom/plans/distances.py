"""Least weighted distances, hop counts and connected components as vertex programs.

Distances follow synchronous Bellman-Ford: superstep 0 delivers the starting
distances; in each step a vertex takes the least of its distance and the
values that arrived, and only a vertex whose distance improved sends
``dist + weight`` along each of its edges.  Run until quiet this gives the
exact least distances; where weights are negative, vertices remember the one
that their distance came through, and a cycle among those is a negative one and ends the run with an
error; run for a fixed ``max_hops`` steps it gives the least
distance over paths of at most ``max_hops`` edges.  Unreached vertices keep a
null distance (infinity).  Sums are 64-bit and an overflow is an error.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import min_of
from vertexloom.operators.components import connected_components
from vertexloom.session import stash


def checked_add(a: Column, b: Column) -> Column:
    """64-bit ``a + b`` that fails the job on overflow whatever the ANSI setting."""
    total = F.try_add(a, b)
    return F.when(
        total.isNull() & a.isNotNull() & b.isNotNull(),
        F.raise_error(F.lit("64-bit overflow in a distance sum")),
    ).otherwise(total)


class NegativeCycleError(ss.NotQuietError):
    """A cycle with a negative sum of weights can be reached, so there are no least distances."""


# The first step after which a run looks for negative cycles; it looks again whenever the steps have doubled.
FIRST_CYCLE_SEARCH = 8


def check_no_cycle(step: int, state: DataFrame) -> None:
    """Fail if the vertices that distances came through (``via``) form a cycle.

    Without a cycle, ``via`` leads to a start in at most ``step`` moves.  Each round doubles the moves, so
    what is still on its way after log2(step) rounds is in a cycle or behind one.
    """
    if step < FIRST_CYCLE_SEARCH or step & (step - 1):
        return
    on_way = state.where("via is not null").select("id", "via")
    for _ in range(step.bit_length()):
        further = on_way.select(F.col("id").alias("via"), F.col("via").alias("next"))
        on_way = stash(on_way.join(further, "via").select("id", F.col("next").alias("via")), "ways-back")
    if found := on_way.select("via").distinct().limit(3).collect():
        shown = ", ".join(repr(row["via"]) for row in found)
        raise NegativeCycleError(f"a negative cycle leads through {shown} (found after superstep {step})")


def traced_distance_program() -> ss.VertexProgram:
    """As :func:`distance_program`, with ``via``, the vertex that the distance came through."""

    def update(step: int) -> dict[str, Column]:
        better = F.coalesce(F.col("inbox.dist") < F.col("dist"), F.col("inbox.dist").isNotNull())
        return {
            "dist": F.when(better, F.col("inbox.dist")).otherwise(F.col("dist")),
            "via": F.when(better, F.col("inbox.via")).otherwise(F.col("via")),
            "changed": better,
            "active": F.lit(False),
        }

    return replace(
        distance_program(),
        state=["dist", "via", "changed"],
        update=update,
        message=lambda step: F.struct(checked_add(F.col("dist"), F.col("weight")).alias("dist"), F.col("id").alias("via")),
    )


def distance_program() -> ss.VertexProgram:
    """Relaxation program: ``dist`` (bigint, null = unreached) and ``changed``."""

    def update(step: int) -> dict[str, Column]:
        new = F.least(F.col("dist"), F.col(ss.INBOX))
        return {
            "dist": new,
            "changed": ~new.eqNullSafe(F.col("dist")),
            "active": F.lit(False),
        }

    return ss.VertexProgram(
        state=["dist", "changed"],
        combiner=min_of(),
        update=update,
        send=lambda step: F.col("changed"),
        message=lambda step: checked_add(F.col("dist"), F.col("weight")),
        stats=lambda step: {"improved": F.count_if(F.col("changed")).cast("bigint")},
    )


def shortest_distances(
    vertices: DataFrame,
    edges: DataFrame,
    starts: DataFrame,
    *,
    max_hops: int | None = None,
    max_steps: int | None = None,
    collect_history: bool = False,
    num_partitions: int | None = None,
    validate: bool = True,
    record: str | None = None,
) -> ss.RunResult:
    """Least distances from ``starts`` (``id, start``) over ``edges`` (``src, dst, weight``).

    ``vertices`` has ``id``.  Edges with a null weight are ignored; starts on
    ids that are no vertex are dropped; of two starts on one id the smaller
    counts.  Without ``max_hops`` the run continues until no distance
    improves.  A negative cycle that can be reached raises :class:`NegativeCycleError`, mostly within
    a few times as many supersteps as it has edges; the safety limit (default: vertex count + 1, the
    Bellman-Ford bound) raises :class:`~vertexloom.operators.superstep.NotQuietError`.
    """
    state = vertices.select(
        "id",
        F.lit(None).cast("bigint").alias("dist"),
        F.lit(False).alias("changed"),
        F.lit(False).alias("active"),
    )
    seeds = starts.select(F.col("id").alias("dst"), F.col("start").cast("bigint").alias("value"))
    weighted = edges.where(F.col("weight").isNotNull()).select(
        "src", "dst", F.col("weight").cast("bigint").alias("weight")
    )
    if max_hops is not None:
        return ss.run(
            state,
            weighted,
            distance_program(),
            messages=seeds,
            last_step=max_hops,
            num_partitions=num_partitions,
            collect_history=collect_history,
            validate=validate,
            record=record,
        )
    limit = max_steps if max_steps is not None else vertices.count() + 1
    program, after_step = distance_program(), None
    if not weighted.where("weight < 0").isEmpty():
        program, after_step = traced_distance_program(), check_no_cycle
        no_one = F.lit(None).cast(vertices.schema["id"].dataType)
        state = state.withColumn("via", no_one)
        seeds = seeds.where("value is not null").select("dst", F.struct(F.col("value").alias("dist"), no_one.alias("via")).alias("value"))
    return ss.run(
        state,
        weighted,
        program,
        after_step=after_step,
        messages=seeds,
        until_quiet=True,
        max_steps=limit,
        num_partitions=num_partitions,
        collect_history=True,
        validate=validate,
        record=record,
    )


def hop_counts(
    vertices: DataFrame,
    edges: DataFrame,
    start_ids: DataFrame,
    *,
    num_partitions: int | None = None,
    validate: bool = True,
) -> ss.RunResult:
    """Fewest edges from any of ``start_ids`` (``id``): distances with unit weights."""
    unit = edges.select("src", "dst", F.lit(1).cast("bigint").alias("weight"))
    starts = start_ids.select("id", F.lit(0).cast("bigint").alias("start"))
    return shortest_distances(
        vertices, unit, starts, num_partitions=num_partitions, validate=validate
    )


def weakly_connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    validate: bool = True,
) -> DataFrame:
    """Label each vertex with the least id of its weakly connected component: ``id, component``.

    Edges count in both directions and only between two vertices.  The number
    of rounds grows with the logarithm of the graph's size, not with its diameter.
    """
    if validate:
        ss.check_unique_ids(vertices)
    ids = vertices.select("id")
    # Stored before any grouping, so that a hub's join task can be split.
    known = stash(
        edges.select("src", "dst")
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"),
        "known-edges",
    )
    found = connected_components(known, "src", "dst")
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
