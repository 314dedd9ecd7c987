"""PageRank as a vertex program, with the rules of the article-ranking job.

* Every rank starts at ``1/N``; ``N`` is supplied by the caller (the article
  job uses the number of dump lines, before de-duplication).
* In each update ``s`` is the sum of ``rank(src)/d(src)`` over all in-link
  occurrences, and the new rank is ``0.15/N + 0.85*s`` when ``s != 0``;
  otherwise the vertex keeps its previous rank.  Superstep 0 only sends, so
  steps 0..10 are ten updates.
* The out-degree ``d`` counts every link occurrence, self-links and links to
  ids that are no vertex included; rank sent to unknown ids is lost and
  nothing is renormalised.
* A vertex votes to halt from step 10 on when its rank moved less than
  ``epsilon`` (default ``0.01/N``), and always from step 30; a halted vertex
  sends nothing.  In the fixed ten-update mode this only affects the
  ``active`` flag after the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import summed_lists, sum_of

DAMPING = 0.85
SETTLE_STEP = 10
LAST_VOTE_STEP = 30


def rank_program(
    n: float,
    *,
    epsilon: float | None = None,
    whole_inbox: bool = False,
    track_halt: bool = False,
    track_change: bool = False,
    page_size: int = 4096,
) -> ss.VertexProgram:
    """The rank vertex program for a graph of ``n`` counted vertices.

    ``track_halt`` keeps ``halted_step`` (the step from which the vertex has
    stayed inactive); ``track_change`` keeps ``change`` (how far the rank
    moved in the step) and reports its total and maximum per step.
    """
    eps = 0.01 / n if epsilon is None else epsilon
    base = (1.0 - DAMPING) / n

    def update(step: int) -> dict[str, Column]:
        s = F.col(ss.INBOX)
        new = F.when(s != F.lit(0.0), F.lit(base) + F.lit(DAMPING) * s).otherwise(F.col("rank"))
        halt = (F.lit(step >= SETTLE_STEP) & (F.abs(new - F.col("rank")) < F.lit(eps))) | F.lit(
            step >= LAST_VOTE_STEP
        )
        out = {"rank": new, "active": ~halt}
        if track_halt:
            out["halted_step"] = F.when(~halt, F.lit(None)).otherwise(
                F.coalesce(F.col("halted_step"), F.lit(step))
            )
        if track_change:
            out["change"] = F.abs(new - F.col("rank"))
        return out

    state = ["rank"] + (["halted_step"] if track_halt else []) + (["change"] if track_change else [])
    def change_stats(step: int) -> dict[str, Column]:
        return {
            "total_change": F.coalesce(F.sum("change"), F.lit(0.0)),
            "max_change": F.coalesce(F.max("change"), F.lit(0.0)),
        }

    combiner = summed_lists(page_size) if whole_inbox else sum_of(0.0)
    return ss.VertexProgram(
        state=state,
        combiner=combiner,
        update=update,
        send=lambda step: F.col("active") & (F.col(ss.DEG) > 0),
        message=lambda step: F.col("rank") / F.col(ss.DEG),
        stats=change_stats if track_change else None,
    )


def initial_ranks(
    vertices: DataFrame, n: float, *, track_halt: bool = False, track_change: bool = False
) -> DataFrame:
    """``id, rank = 1/n, [halted_step], [change], active = true`` for every vertex id."""
    cols = [F.col("id"), F.lit(1.0 / n).alias("rank")]
    if track_halt:
        cols.append(F.lit(None).cast("int").alias("halted_step"))
    if track_change:
        cols.append(F.lit(0.0).alias("change"))
    cols.append(F.lit(True).alias("active"))
    return vertices.select(*cols)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    n: float | None = None,
    last_step: int = 10,
    until_quiet: bool = False,
    whole_inbox: bool = False,
    track_halt: bool = False,
    track_change: bool = False,
    collect_history: bool = False,
    num_partitions: int | None = None,
    state: DataFrame | None = None,
    messages: DataFrame | None = None,
    first_step: int = 0,
    max_steps: int | None = None,
    validate: bool = True,
    keep_edges: bool = False,
) -> ss.RunResult:
    """Rank ``vertices`` (``id``) over ``edges`` (``src, dst``).

    ``n`` defaults to the vertex count.  ``state`` and ``messages`` resume a
    stopped run at ``first_step`` (state ``id, rank, active`` and the
    messages the stopped run, called with ``keep_edges``, sent last).  With ``until_quiet`` the run uses
    vote to halt and ends by step 30.
    """
    if n is None:
        n = float(vertices.count())
    if n <= 0:
        if n < 0 or not vertices.isEmpty():
            raise ValueError("ranking needs N > 0")
        n = 1.0  # no vertices, no ranks
    program = rank_program(n, whole_inbox=whole_inbox, track_halt=track_halt, track_change=track_change)
    start = (
        state
        if state is not None
        else initial_ranks(vertices, n, track_halt=track_halt, track_change=track_change)
    )
    return ss.run(
        start,
        edges.select("src", "dst"),
        program,
        messages=messages,
        first_step=first_step,
        last_step=last_step,
        until_quiet=until_quiet,
        max_steps=max_steps if max_steps is not None else (LAST_VOTE_STEP + 2 if until_quiet else None),
        num_partitions=num_partitions,
        collect_history=collect_history,
        validate=validate,
        keep_edges=keep_edges,
    )


def scaled(rank: Column, n: float) -> Column:
    """``round(rank * N + 1e-10, 6)``: a rank on the 1/N scale, off rounding ties."""
    return F.round(rank * F.lit(n) + F.lit(1e-10), 6)
