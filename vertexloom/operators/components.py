"""Connected components by contraction, in a number of rounds that grows with log(vertices)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexloom.session import stash

JUMPS = 2


def _first(end: str) -> Column:
    """A vertex with its place in a random order that all rounds share."""
    return F.struct(F.xxhash64(end).alias("order"), F.col(end).alias("to"))


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The component of every vertex that a link to another one names: (id, component).

    ``component`` is the smallest id in it.  The direction of links does not
    matter; repeated links, loops and links with a null end add nothing.  In each round every
    vertex points to its first neighbour in a random order, pointers are followed ``2 ** JUMPS``
    steps, and the vertices that meet become one.  In a random order pointers soon
    end, however the ids run along a chain; and as a merged vertex keeps the first of
    its names, all neighbours of a hub join it in the next round.  All tables of a round are
    aggregates and joins on vertex ids, so a hub costs one row for each link.
    """
    ends = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    edges = stash(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = both.groupBy(F.col("a").alias("id")).agg(F.min(_first("b")).alias("next"))
        target = target.select("id", F.least(_first("id"), "next")["to"].alias("to"))
        for _ in range(JUMPS):
            target = stash(target, "pointers")
            onward = target.select(F.col("id").alias("to"), F.col("to").alias("next"))
            target = target.join(onward, "to").select("id", F.col("next").alias("to"))
        target = stash(target, "pointers")
        if found is None:
            found = target.select("id", F.col("to").alias("component"))
        else:
            moved = target.select(F.col("id").alias("component"), "to")
            found = found.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        found = stash(found, "components")
        ends = edges.join(target.select(F.col("id").alias("a"), F.col("to").alias("x")), "a").join(
            target.select(F.col("id").alias("b"), F.col("to").alias("y")), "b"
        )
        ends = ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        edges = stash(ends.distinct(), "links")
    if found is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return by_smallest(found)


def by_smallest(found: DataFrame) -> DataFrame:
    """Name each ``component`` of ``found`` (stored: id, component) by its smallest id."""
    smallest = found.groupBy("component").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "component").select("id", F.col("smallest").alias("component"))
