"""How readers who follow the fewest links from some start pages spread over a link graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import Combiner
from vertexloom.plans.structure import title_graph
from vertexloom.session import stash

START_PAGES = ("Main Index", "List of Rivers")
# Least share of routes that a vertex passes on, next to the largest of its distance. Keeps quotients finite.
LEAST_SHARE = 1e-250


def _sums(size: int) -> Combiner:
    """Sums of arrays, position by position; repeated edges count once."""
    return Combiner(
        "array_sums", lambda v, c: v, lambda v: F.array(*[F.sum(F.get(v, F.lit(i))) for i in range(size)]), F.array(*[F.lit(0.0)] * size)
    )


def reading_traffic(vertices: DataFrame, edges: DataFrame, starts: Sequence) -> DataFrame:
    """Readers who arrive at and pass through each vertex: ``id, arriving, passing``.

    From each of ``starts`` one reader goes to every other vertex that can be reached along ``edges``
    (``src, dst``), over the fewest of them, and is split evenly among the shortest routes.  Repeated and
    unknown starts, repeated edges and loops change nothing.  All starts are followed at once, with a
    few numbers a vertex for each, so they should be few.

    One run goes outwards and counts the shortest routes to each vertex; a second goes back, from the
    farthest vertices on, and hands the readers to the vertices that they came through.  The counts can
    exceed any number type, so at each distance they are told relative to the largest one there.
    """
    starts = list(dict.fromkeys(starts))
    if not starts:
        return vertices.select("id", F.lit(0).cast("bigint").alias("arriving"), F.lit(0.0).alias("passing"))
    each, largest = range(len(starts)), {}

    def per_start(value) -> Column:
        return F.array(*[value(i) for i in each])

    def at(i: int, distance: int) -> Column:
        return F.coalesce(F.col("hops")[i] == distance, F.lit(False))

    def share(i: int, distance: int) -> Column:
        return F.greatest(F.col("routes")[i] / F.lit(largest[distance][i]), F.lit(LEAST_SHARE))

    def any_at(distance: int) -> Column:
        return F.exists("hops", lambda h: F.coalesce(h == distance, F.lit(False)))

    def reach(step: int) -> dict[str, Column]:
        new = [F.col("hops")[i].isNull() & (F.col(ss.INBOX)[i] > 0) for i in each]
        return {
            "hops": per_start(lambda i: F.when(new[i], F.lit(step)).otherwise(F.col("hops")[i])),
            "routes": per_start(lambda i: F.when(new[i], F.col(ss.INBOX)[i]).otherwise(F.col("routes")[i])),
            "active": F.lit(False),
        }

    def measure(step: int, state: DataFrame) -> None:
        found = state.where(any_at(step)).agg(*[F.max(F.when(at(i, step), F.col("routes")[i])) for i in each]).first()
        largest[step] = [value or 1.0 for value in found]

    outwards = ss.VertexProgram(
        state=["hops", "routes"],
        combiner=_sums(len(starts)),
        update=reach,
        send=any_at,
        message=lambda step: per_start(lambda i: F.when(at(i, step), share(i, step)).otherwise(0.0)),
    )
    begin = vertices.select(
        "id",
        per_start(lambda i: F.when(F.col("id") == F.lit(starts[i]), F.lit(0))).alias("hops"),
        per_start(lambda i: F.when(F.col("id") == F.lit(starts[i]), F.lit(1.0))).alias("routes"),
        F.lit(False).alias("active"),
    )
    reached = ss.run(begin, edges.select("src", "dst"), outwards, until_quiet=True, after_step=measure)
    farthest = reached.last_step

    def collect(step: int) -> dict[str, Column]:
        here = farthest - step
        came = per_start(lambda i: F.when(at(i, here), F.col(ss.INBOX)[i] * share(i, here)).otherwise(F.col("passing")[i]))
        return {"passing": came, "active": F.lit(False)}

    back = ss.VertexProgram(
        state=["hops", "routes", "passing"],
        combiner=_sums(len(starts)),
        update=collect,
        send=lambda step: any_at(farthest - step),
        message=lambda step: per_start(
            lambda i: F.when(at(i, farthest - step), (F.coalesce(F.col("passing")[i], F.lit(0.0)) + 1) / F.col("routes")[i]).otherwise(0.0)
        ),
    )
    state = reached.vertices.select("id", "hops", "routes", per_start(lambda i: F.lit(None).cast("double")).alias("passing"), "active")
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    # The starts themselves, at distance 0, are on no route's inside.
    returned = ss.run(state, backwards, back, last_step=max(farthest - 1, 0), validate=False)
    others = [F.coalesce(F.col("hops")[i] > 0, F.lit(False)) for i in each]
    found = stash(
        returned.vertices.select(
            "id",
            sum((o.cast("bigint") for o in others), F.lit(0).cast("bigint")).alias("arriving"),
            sum((F.coalesce(F.when(o, F.col("passing")[i]), F.lit(0.0)) for i, o in enumerate(others)), F.lit(0.0)).alias("passing"),
        ),
        "traffic",
    )
    reached.close()
    returned.close()
    return found


def start_page_traffic(spark: SparkSession, folder: str, starts: Sequence[str] = START_PAGES) -> DataFrame:
    """How much of the reading from the start pages leads through each article: ``title, arriving, passing``."""
    return reading_traffic(*title_graph(spark, folder), starts).withColumnRenamed("id", "title")
