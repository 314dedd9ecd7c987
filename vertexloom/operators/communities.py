"""Communities that link densely among themselves, by moving vertices and then whole communities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexloom.operators.components import connected_components
from vertexloom.operators.superstep import TableStore, auto_partitions
from vertexloom.session import shuffle_partitions, stash

# Moving ends once this many rounds together add less than this share of the modularity reached.
PATIENCE = 4
LEAST_GAIN = 0.03


def _order(community: str, turn: int) -> Column:
    """Place of a community in the random order of a round."""
    return F.xxhash64(F.lit(turn), F.col(community))


def _offers(edges: DataFrame, members: DataFrame, ends: float, turn: int) -> DataFrame:
    """The best community beside each vertex: ``id, degree, community, inside, total, gain, best``.

    ``inside`` is the weight of its edges into its own community, ``total`` the degrees there, and ``gain`` what a
    move to ``best`` adds to the modularity.
    """
    totals = members.groupBy("community").agg(F.sum("degree").alias("total"))
    placed = members.join(totals, "community")
    beside = placed.select(F.col("id").alias("b"), F.col("community").alias("other"), F.col("total").alias("other_total"))
    near = edges.join(beside.hint("shuffle_hash"), "b").select(F.col("a").alias("id"), "other", "other_total", "weight")
    # Dealt by vertex before they are summed, they need not move again to be compared.
    near = near.repartition("id").groupBy("id", "other", "other_total").agg(F.sum("weight").alias("weight"))
    joined = placed.join(near, "id", "left")
    own = F.col("other") == F.col("community")
    # What a vertex adds to a community that it is not in, in units of half the ends.
    value = F.col("weight") - F.col("degree") * F.col("other_total") / ends
    best = F.max(F.when(~own, F.struct(value.alias("value"), F.bitwise_not(_order("other", turn)).alias("order"), F.col("other").alias("to"))))
    inside = F.coalesce(F.sum(F.when(own, F.col("weight"))), F.lit(0))
    found = joined.groupBy("id", "degree", "community", "total").agg(best.alias("best"), inside.alias("inside"))
    stay = F.col("inside") - F.col("degree") * (F.col("total") - F.col("degree")) / ends
    return found.select("id", "degree", "community", "inside", "total", (2 * (F.col("best.value") - stay) / ends).alias("gain"), F.col("best.to").alias("best"))


def _move(edges: DataFrame, vertices: DataFrame, ends: float) -> tuple[DataFrame, float]:
    """Move single vertices while that pays: ``id, degree, community`` and the modularity reached.

    All vertices choose at once.  Two that follow each other would swap places for ever, so in each round
    communities stand in a new random order and vertices only move down it.  Equal gains go to the lowest.
    """
    within = ends - (edges.agg(F.sum("weight")).first()[0] or 0)
    members = vertices.withColumn("community", F.col("id"))
    best, reached, past, turn = members, float("-inf"), [], 0
    while True:
        offers = stash(_offers(edges, members, ends, turn), "community-offers")
        inside, squares, movers = offers.agg(
            F.sum("inside"), F.sum(F.col("degree") * F.col("total").cast("double")), F.count_if(F.col("gain") > 1e-12)
        ).first()
        modularity = (within + inside) / ends - squares / ends**2
        if modularity > reached:
            best, reached = offers.select("id", "degree", "community"), modularity
        past.append(reached)
        if not movers or (len(past) > PATIENCE and past[-1] - past[-1 - PATIENCE] < LEAST_GAIN * abs(reached)):
            return best, reached
        moves = (F.col("gain") > 1e-12) & (_order("best", turn) < _order("community", turn))
        members = offers.select("id", "degree", F.when(moves, F.col("best")).otherwise(F.col("community")).alias("community"))
        turn += 1


def _grouped(edges: DataFrame, ends: float, store: TableStore, parts: int) -> DataFrame:
    """Move vertices, then communities as vertices, and so on until nothing is gained: ``id, community``."""
    found, before, level = None, float("-inf"), 0
    vertices = stash(edges.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("degree")), "community-vertices")
    while True:
        edges = store.save(edges.repartition(parts, "b"), f"edges_{level}", parts, ["b"])
        moved, reached = _move(edges, vertices, ends)
        names = moved.select("id", "community")
        found = names if found is None else found.withColumnRenamed("community", "c").join(names.withColumnRenamed("id", "c"), "c").select("id", "community")
        found = stash(found, "communities")
        if reached - before < LEAST_GAIN / PATIENCE * abs(reached):
            return found
        before, level = reached, level + 1
        vertices = stash(moved.groupBy(F.col("community").alias("id")).agg(F.sum("degree").alias("degree")), "community-vertices")
        for end in ("a", "b"):
            edges = edges.join(names.select(F.col("id").alias(end), F.col("community").alias(f"{end}_in")), end)
        edges = edges.where("a_in <> b_in").groupBy(F.col("a_in").alias("a"), F.col("b_in").alias("b")).agg(F.sum("weight").alias("weight"))


def dense_communities(pairs: DataFrame) -> DataFrame:
    """The community of every vertex that has a neighbour: ``id, community``.

    ``pairs`` has each pair of neighbours once, as ``a, b``; ``community`` is the smallest id in it.  Communities are
    chosen for high modularity: the share of pairs inside them, less the share that their degrees would give by
    chance.  Vertices move to the community beside them that raises it most; then communities become vertices, and
    so on until nothing is gained.  Communities that fell apart on the way are split at the end, which
    never lowers the modularity.  No task sees more than one row for each edge of a vertex.  Edges are stored by
    the end that tells its community, so in each of the many rounds they move once, to the end that chooses.
    """
    pairs = stash(pairs.select("a", "b"), "neighbour-pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ends = 2.0 * pairs.count()
    if not ends:
        return pairs.select(F.col("a").alias("id"), F.col("b").alias("community"))
    store, parts = TableStore(pairs.sparkSession, "communities"), auto_partitions(pairs.sparkSession, int(ends))
    with shuffle_partitions(pairs.sparkSession, parts):
        found = _grouped(both.withColumn("weight", F.lit(1).cast("bigint")), ends, store, parts)
    store.drop_all()

    inside = pairs
    for end in ("a", "b"):
        inside = inside.join(found.select(F.col("id").alias(end), F.col("community").alias(f"{end}_in")), end)
    whole = connected_components(inside.where("a_in = b_in"), "a", "b")
    return found.select("id").join(whole, "id", "left").select("id", F.coalesce("component", "id").alias("community"))
