"""The ranks at which updates settle, and what importing a second dump changes in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import sum_of
from vertexloom.plans.articles import dump_lines, link_graph_of
from vertexloom.plans.pagerank import DAMPING
from vertexloom.session import numbered, read_table, stash

# Updates between two leaps ahead.
LEAP_EVERY = 5


def settled_ranks(vertices: DataFrame, edges: DataFrame, error: float = 0.0005) -> DataFrame:
    """The value of each vertex once updates change nothing more: ``id, value``.

    A vertex without in-links has 1, any other 0.15 + 0.85 * the sum of each source's value divided by
    its out-degree, over all of ``edges`` (``src, dst``), repeated ones too.  No value is off
    by more than about the share ``error`` of itself.

    Plain updates come closer by 15% a step.  So every few steps each value leaps to where its last change
    leads if changes go on shrinking as they did in total.  Where values swing, leaps lead astray; they
    end once one has not paid.  Wherever the values come from, one more update tells how good they are: if
    it moves none by more than ``error`` times the constant part of its formula, all are within that
    share of the settled ones.
    """
    constant = 1 - DAMPING
    moved, at_leap, ahead, settled = float("inf"), float("inf"), 0.0, False

    def update(step: int) -> dict[str, Column]:
        if step == 0 or settled:
            return {"active": F.lit(step == 0)}
        value = F.when(F.col(ss.HAS_MAIL), constant + DAMPING * F.col(ss.INBOX)).otherwise(1.0)
        change = value - F.col("sent")
        return {"value": value, "change": change, "sent": F.greatest(value + change * ahead, F.lit(constant)), "active": F.lit(True)}

    def measure(step: int, state: DataFrame) -> None:
        nonlocal moved, at_leap, ahead, settled
        if step == 0 or settled:
            return
        total, most = state.agg(F.sum(F.abs("change")), F.max(F.abs("change"))).first()
        shrinks, moved, ahead = min((total or 0.0) / moved, DAMPING), total or 0.0, 0.0
        settled = (most or 0.0) <= error * constant
        if step % LEAP_EVERY == 0 and not settled:
            # Plain updates alone would have come as far as this since the last leap.
            pays = moved <= at_leap * DAMPING**LEAP_EVERY
            at_leap, ahead = (moved, shrinks / (1 - shrinks)) if pays else (0.0, 0.0)

    program = ss.VertexProgram(
        state=["value", "change", "sent"],
        combiner=sum_of(0.0),
        update=update,
        send=lambda step: F.lit(not settled),
        message=lambda step: F.col("sent") / F.col(ss.DEG),
    )
    begin = vertices.select("id", F.lit(1.0).alias("value"), F.lit(0.0).alias("change"), F.lit(1.0).alias("sent"), F.lit(True).alias("active"))
    result = ss.run(begin, edges.select("src", "dst"), program, until_quiet=True, after_step=measure)
    found = stash(result.vertices.select("id", "value"), "settled-ranks")
    result.close()
    return found


def rank_changes(lines: DataFrame, imported: DataFrame) -> DataFrame:
    """Settled values of all articles without and with the imported lines: ``title, before, after``.

    Both tables have ``line``.  Of lines with one title the smallest is kept, so an import can replace an
    article's links.  ``before`` is null for titles that only the import has.  Both graphs are
    ranked in one run, as parts without a link between them.
    """
    graphs = [link_graph_of(lines), link_graph_of(lines.unionByName(imported))]
    # Ids travel in every step, so they are numbers: below zero before the import, which takes no title away.
    numbers = numbered(graphs[1].vertices)
    vertices, edges = [], []
    for graph, own in zip(graphs, (F.bitwise_not("number"), F.col("number"))):
        ids = numbers.select(F.col("id").alias("title"), own.alias("id"))
        articles = graph.articles.select("title", "links").join(ids, "title")
        vertices.append(articles.select("id"))
        # Links to no article lead to null: they count in the out-degree, and no vertex gets what they carry.
        links = articles.select(F.col("id").alias("src"), F.explode("links").alias("title"))
        edges.append(links.join(ids.withColumnRenamed("id", "dst"), "title", "left").select("src", "dst"))
    found = settled_ranks(vertices[0].unionByName(vertices[1]), edges[0].unionByName(edges[1]))
    before, after = (F.max(F.when(side, F.col("value"))).alias(name) for name, side in (("before", F.col("id") < 0), ("after", F.col("id") >= 0)))
    changes = found.groupBy(F.greatest("id", F.bitwise_not("id")).alias("number")).agg(before, after)
    return changes.join(numbers, "number").select(F.col("id").alias("title"), "before", "after")


def import_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Settled ranks of the articles of a dump before and after a second one is imported: ``title, before, after``."""
    return rank_changes(dump_lines(spark, folder), read_table(spark, folder, "dump_imports").select("line"))
