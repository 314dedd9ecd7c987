"""User-written vertex programs over the structured link graph.

These queries show the ways to extend the engine:

* ``python_vertex_program``: regions around the listed start nodes; the vertex
  update and the fold of its mail are Python, and nodes mail their start node directly;
* ``redirect_free_edges``: links past all redirects, by nodes that rewrite their edges;
* ``python_combiner``: a per-node summary of incoming link weights
  (count, total, largest) folded by user Python code;
* ``struct_payload_program``: a shortest-path tree whose state and messages
  are nested structs with an array (distance, predecessor and the path of
  node ids from the start), combined by the struct ordering.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.operators import superstep as ss
from vertexloom.operators.combiners import Combiner, PythonCombiner
from vertexloom.operators.python_program import PandasVertexProgram
from vertexloom.plans.link_graph import arcs, nodes
from vertexloom.plans.structure import redirect_ways
from vertexloom.session import read_table, stash


def _link_graph_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ids = nodes(spark, folder).select(F.col("node_id").alias("id"))
    edges = (
        arcs(spark, folder)
        .where(F.col("dst_id").isNotNull() & F.col("weight").isNotNull())
        .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight")
    )
    starts = (
        read_table(spark, folder, "source_nodes")
        .groupBy(F.col("node_id").alias("id"))
        .agg(F.min("start_dist").alias("start"))
    )
    return ids, edges, starts


# Mail of the region program: a way from a start node, or nodes that joined (1) or left (-1) a region.
REGION_MAIL = "struct<dist:bigint,source:bigint,members:bigint>"


def _nearer(a: tuple, b: tuple) -> tuple:
    """The nearer of two (distance, start node) pairs; ties go to the smaller start node."""
    return b if a[0] is None else a if b[0] is None else min(a, b)


REGION_COMBINER = PythonCombiner(
    fields="dist bigint, source bigint, members bigint",
    zero=lambda: (None, None, 0),
    fold=lambda acc, m: (*_nearer(acc[:2], (m["dist"], m["source"])), acc[2] + m["members"]),
    merge=lambda a, b: (*_nearer(a[:2], b[:2]), a[2] + b[2]),
)


def region_update(frame: pd.DataFrame, step: int) -> pd.DataFrame:
    """Move each node to the nearest start node it has heard of, and tell both start nodes."""
    # Columns of objects keep 64-bit values exact beside nulls.
    dists, sources, members = (frame[c].astype(object).to_numpy(copy=True) for c in ("dist", "source", "members"))
    changed, told, inbox = [False] * len(frame), [[]] * len(frame), frame["inbox"].to_numpy()
    # Nodes without mail, most of them in most steps, stay as they are.
    for i in frame["has_mail"].to_numpy(dtype=bool).nonzero()[0]:
        mail, old = inbox[i], (None, None) if dists[i] is pd.NA else (dists[i], sources[i])
        new = _nearer(old, (mail["dist"], mail["source"]))
        moves = [(old[1], -1), (new[1], 1)] if new[1] != old[1] else []
        told[i] = [
            {"dst": start, "value": {"dist": None, "source": None, "members": change}} for start, change in moves if start is not None
        ]
        dists[i], sources[i] = (pd.NA if value is None else value for value in new)
        members[i] += mail["members"]
        changed[i] = new != old
    columns = {"dist": dists, "source": sources, "members": members, "changed": changed, "told": told, "active": False}
    return pd.DataFrame(columns, index=frame.index)


def region_program() -> PandasVertexProgram:
    return PandasVertexProgram(
        state=["dist", "source", "members", "changed", "told"],
        combiner=REGION_COMBINER,
        update=None,
        send=lambda step: F.col("changed"),
        message=lambda step: F.struct(
            (F.col("dist") + F.col("weight")).alias("dist"), "source", F.lit(0).cast("bigint").alias("members")
        ),
        outbox="told",
        compute=region_update,
    )


def start_regions(ids: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The region of each node: ``node_id, dist, source_id, members``.

    A node belongs to the start node nearest to it over ``edges`` (``src, dst, weight``), ties to the
    smaller id; ``starts`` has ``id, start``.  ``members`` is the size of the region that a start node
    leads, which its nodes report to it by mail, and 0 for all others.
    """
    none = F.lit(None).cast("bigint")
    state = ids.select(
        "id", none.alias("dist"), none.alias("source"), F.lit(0).cast("bigint").alias("members"), F.lit(False).alias("changed"),
        F.array().cast(f"array<struct<dst:bigint,value:{REGION_MAIL}>>").alias("told"), F.lit(False).alias("active"),
    )
    seeds = starts.select(
        F.col("id").alias("dst"),
        F.struct(F.col("start").alias("dist"), F.col("id").alias("source"), F.lit(0).cast("bigint").alias("members")).alias("value"),
    )
    # Distances settle within as many steps as there are nodes; the last reports take two more.
    result = ss.run(state, edges, region_program(), messages=seeds, until_quiet=True, max_steps=ids.count() + 3)
    found = stash(result.vertices, "regions")
    result.close()
    return found.select(F.col("id").alias("node_id"), "dist", F.col("source").alias("source_id"), "members")


def python_vertex_program(spark: SparkSession, folder: str) -> DataFrame:
    """Regions around the start nodes by a program in Python: ``node_id, dist, source_id, members``."""
    return start_regions(*_link_graph_inputs(spark, folder))


REDIRECT_MAIL = "struct<followed:boolean,final:bigint>"
REDIRECT_COMBINER = PythonCombiner(
    fields="followed boolean, final bigint",
    zero=lambda: (False, None),
    fold=lambda acc, m: (acc[0] or m["followed"], m["final"] if acc[1] is None else acc[1]),
    merge=lambda a, b: (a[0] or b[0], b[1] if a[1] is None else a[1]),
)


def redirect_update(frame: pd.DataFrame, step: int) -> pd.DataFrame:
    """Learn the page a node stands for, and whether redirects lead to the node.

    Each redirect first mails the node it leads to.  A page stands for itself; once mailed,
    it answers along the link of each redirect, and these pass the answer on.
    """
    rows = []
    for node, redirect, to, final, followed, answered, mail in zip(
        *[frame[c].astype(object) for c in ("id", "redirect", "to", "final", "followed", "answered", "inbox")]
    ):
        known = None if final is pd.NA else final
        now = known if known is not None else mail["final"] if redirect else node
        followed = followed or mail["followed"]
        answers = followed and now is not None and not answered
        asks = step == 0 and redirect and to is not pd.NA
        told = [{"dst": to, "value": {"followed": True, "final": None}}] if asks else []
        rows.append((redirect, None if to is pd.NA else to, now, known is None and now is not None, followed, answers, answered or answers, told, False))
    names = ["redirect", "to", "final", "learned", "followed", "answers", "answered", "told", "active"]
    return pd.DataFrame(rows, columns=names, dtype=object)


def redirect_program() -> PandasVertexProgram:
    return PandasVertexProgram(
        state=["redirect", "to", "final", "learned", "followed", "answers", "answered", "told"],
        combiner=REDIRECT_COMBINER,
        update=None,
        send=lambda step: F.col("answers"),
        message=lambda step: F.when(F.col("leads"), F.struct(F.lit(False).alias("followed"), "final")),
        outbox="told",
        rewires=lambda step: F.col("learned"),
        new_edges=lambda step: F.array(F.struct("dst", F.col("final").alias("target"), "leads")),
        compute=redirect_update,
    )


def bypass_redirects(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Links between pages when none stops at a redirect: ``src_id, dst_id, links, via_redirects``.

    ``links`` counts the arcs from a page that end at the page ``dst_id``, repeated ones too,
    and ``via_redirects`` those that took a redirect.  In the graph of the program a node's out-edges
    are the links *to* it, so a node that learns its page can write that into all of them.
    The steps taken grow with the longest chain of redirects; a chain in a loop gets no answer.
    """
    none, no = F.lit(None).cast("bigint"), F.lit(False)
    ways = stash(redirect_ways(nodes, arcs), "redirect-ways")
    state = ways.select(
        F.col("node_id").alias("id"), "redirect", F.when(F.col("redirect"), F.col("to")).alias("to"), none.alias("final"),
        no.alias("learned"), no.alias("followed"), no.alias("answers"), no.alias("answered"),
        F.array().cast(f"array<struct<dst:bigint,value:{REDIRECT_MAIL}>>").alias("told"), no.alias("active"),
    )
    edges = arcs.where("dst_id is not null").select(
        F.col("dst_id").alias("src"), F.col("src_id").alias("dst"), none.alias("target"), no.alias("leads")
    )
    leads = ways.where("redirect and to is not null").select(
        F.col("to").alias("src"), F.col("node_id").alias("dst"), none.alias("target"), F.lit(True).alias("leads")
    )
    result = ss.run(state, edges.unionByName(leads), redirect_program(), until_quiet=True, keep_edges=True)
    links = (
        result.edges.where("not leads and target is not null")
        .groupBy(F.col("dst").alias("src_id"), F.col("target").alias("dst_id"))
        .agg(F.sum(ss.COPIES).alias("links"), F.sum(F.when(F.col("src") != F.col("target"), F.col(ss.COPIES)).otherwise(0)).alias("via_redirects"))
    )
    pages = ways.where("not redirect").select(F.col("node_id").alias("src_id"))
    found = stash(links.join(pages, "src_id"), "redirect-free-links")
    result.close()
    return found.select("src_id", "dst_id", "links", "via_redirects")


def redirect_free_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The links between pages of the link graph, past all redirects: ``src_id, dst_id, links, via_redirects``."""
    return bypass_redirects(nodes(spark, folder), arcs(spark, folder))


# Incoming weight summary: number of messages, their total and the largest.
WEIGHT_SUMMARY = PythonCombiner(
    fields="messages bigint, total bigint, largest bigint",
    zero=lambda: (0, 0, None),
    fold=lambda acc, w: (acc[0] + 1, acc[1] + int(w), int(w) if acc[2] is None else max(acc[2], int(w))),
    merge=lambda a, b: (
        a[0] + b[0],
        a[1] + b[1],
        b[2] if a[2] is None else a[2] if b[2] is None else max(a[2], b[2]),
    ),
)


def python_combiner(spark: SparkSession, folder: str) -> DataFrame:
    """Per node ``messages, total, largest`` of incoming weights, folded in Python."""
    ids = nodes(spark, folder).select(F.col("node_id").alias("id"))
    msgs = (
        arcs(spark, folder)
        .where(F.col("dst_id").isNotNull() & F.col("weight").isNotNull())
        .select(F.col("dst_id").alias("dst"), F.col("weight").alias("value"))
    )
    delivered = ss.deliver(ids, ss.combine_messages(msgs, WEIGHT_SUMMARY), WEIGHT_SUMMARY)
    return delivered.select(
        F.col("id").alias("node_id"),
        F.col("inbox.messages").alias("messages"),
        F.col("inbox.total").alias("total"),
        F.col("inbox.largest").alias("largest"),
        ss.HAS_MAIL,
    )


# Compared field by field.  As every link adds a hop, no way along links of weight 0 leads back to itself.
PATH_TYPE = "struct<dist:bigint,hops:int,via:bigint,path:array<bigint>>"


def _better(a: Column, b: Column) -> Column:
    """The smaller of two path structs (null counts as infinity)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).when(b < a, b).otherwise(a)


def path_tree_program() -> ss.VertexProgram:
    """Shortest-path tree: ``best`` holds distance, predecessor and path of ids."""

    def update(step: int) -> dict[str, Column]:
        new = _better(F.col("best"), F.col(ss.INBOX))
        return {"best": new, "changed": ~new.eqNullSafe(F.col("best")), "active": F.lit(False)}

    return ss.VertexProgram(
        state=["best", "changed"],
        combiner=Combiner("min_path", lambda v, c: v, F.min, F.lit(None).cast(PATH_TYPE)),
        update=update,
        send=lambda step: F.col("changed"),
        message=lambda step: F.struct(
            (F.col("best.dist") + F.col("weight")).alias("dist"),
            (F.col("best.hops") + 1).alias("hops"),
            F.col("id").alias("via"),
            F.concat(F.col("best.path"), F.array(F.col("id"))).alias("path"),
        ),
    )


def struct_payload_program(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest-path tree from the start nodes: ``node_id, dist, via, path``."""
    return shortest_path_tree(*_link_graph_inputs(spark, folder))


def shortest_path_tree(ids: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``node_id, dist, via, path`` over ``edges`` (``src, dst, weight``) from ``starts`` (``id, start``).

    Ties at equal distance go to the fewest links, the smaller predecessor, then the smaller path.
    """
    state = ids.select(
        "id", F.lit(None).cast(PATH_TYPE).alias("best"), F.lit(False).alias("changed"), F.lit(False).alias("active")
    )
    seeds = starts.select(
        F.col("id").alias("dst"),
        F.struct(
            F.col("start").alias("dist"),
            F.lit(0).alias("hops"),
            F.lit(None).cast("bigint").alias("via"),
            F.array().cast("array<bigint>").alias("path"),
        ).alias("value"),
    )
    result = ss.run(state, edges, path_tree_program(), messages=seeds, until_quiet=True, max_steps=ids.count() + 1)
    return result.vertices.select(
        F.col("id").alias("node_id"), F.col("best.dist").alias("dist"), F.col("best.via").alias("via"), F.col("best.path").alias("path")
    )
