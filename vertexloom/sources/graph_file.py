"""Weighted graph-file source: edges, vertices and starting distances in one text file.

Lines are tab-separated with trailing empty fields dropped.  Blank lines and
comment lines (optional white space, then ``#``) are skipped.  The field
count gives the kind of a line:

* 3 fields ``src dst weight``: an edge, which also declares ``src``;
* 2 fields ``id value``: a starting distance, which also declares ``id``;
* 1 field ``id``: a vertex;
* 4 or more fields: declares its first field only ("wide").

A weight or start value must be a base-10 64-bit integer; a line whose value
is not one is rejected and contributes nothing.  Ids are compared exactly
(case, white space and leading zeros count), so ``a`` and ``A`` or ``7`` and
``07`` are different vertices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.functions.text import field, is_blank, is_comment, parse_int64, split_fields
from vertexloom.session import spread, stash

KINDS = ("blank", "comment", "edge", "start", "vertex", "wide", "rejected")


class RejectedGraphLinesError(ValueError):
    """Raised in strict mode when a weight or start value is not an integer."""


def read_graph_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a graph file stored as plain text into a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify every line.

    Returns ``line, kind, id, dst, value, bad_value`` where ``id`` is the
    declared first field (null for blank, comment and rejected lines),
    ``dst`` the edge target, ``value`` the parsed weight or start value and
    ``bad_value`` the offending text of a rejected line.
    """
    # Split once; the later projections read the array.  Filters on the
    # result may still be pushed below this projection with the split
    # inlined, which is why the split itself avoids regular expressions.
    split = spread(lines).select("line", split_fields(F.col("line")).alias("_parts"))
    parts = F.col("_parts")
    n = F.size(parts)
    raw_value = F.when(n == 3, field(parts, 2)).when(n == 2, field(parts, 1))
    staged = split.select(
        "line",
        is_blank(F.col("line")).alias("_blank"),
        is_comment(F.col("line")).alias("_comment"),
        n.alias("_n"),
        field(parts, 0).alias("_first"),
        F.when(n == 3, field(parts, 1)).alias("_dst"),
        raw_value.alias("_raw_value"),
    ).withColumn("_value", parse_int64(F.col("_raw_value")))
    kind = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_comment"), F.lit("comment"))
        .when(F.col("_raw_value").isNotNull() & F.col("_value").isNull(), F.lit("rejected"))
        .when(F.col("_n") == 3, F.lit("edge"))
        .when(F.col("_n") == 2, F.lit("start"))
        .when(F.col("_n") == 1, F.lit("vertex"))
        .otherwise(F.lit("wide"))
    )
    declares = kind.isin("edge", "start", "vertex", "wide")
    return staged.select(
        "line",
        kind.alias("kind"),
        F.when(declares, F.col("_first")).alias("id"),
        F.when(kind == "edge", F.col("_dst")).alias("dst"),
        F.when(kind.isin("edge", "start"), F.col("_value")).alias("value"),
        F.when(kind == "rejected", F.col("_raw_value")).alias("bad_value"),
    )


@dataclass
class GraphFile:
    """Tables a graph file declares.

    ``vertices``: ``id, lines`` (one row per declared id).
    ``edge_lines``: ``src, dst, weight`` (one row per valid edge line, repeats kept).
    ``starts``: ``id, start, lines`` (least start value per id).
    ``rejected``: ``line, bad_value``.
    """

    vertices: DataFrame
    edge_lines: DataFrame
    starts: DataFrame
    rejected: DataFrame


def graph_file(lines: DataFrame, *, store: bool = False) -> GraphFile:
    """Split a classified graph file into its vertex, edge, start and rejected tables.

    With ``store`` the parsed lines are written once to the shared work
    folder, so a job that reads the vertices, edges and starts several times
    parses the text only once.
    """
    records = classify_lines(lines)
    if store:
        records = stash(records.where(~F.col("kind").isin("comment", "blank")), "parsed_graph_file")
    vertices = (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    edge_lines = records.where(F.col("kind") == "edge").select(
        F.col("id").alias("src"), "dst", F.col("value").alias("weight")
    )
    starts = (
        records.where(F.col("kind") == "start")
        .groupBy("id")
        .agg(F.min("value").alias("start"), F.count(F.lit(1)).alias("lines"))
    )
    rejected = records.where(F.col("kind") == "rejected").select("line", "bad_value")
    return GraphFile(vertices=vertices, edge_lines=edge_lines, starts=starts, rejected=rejected)


def fail_on_rejected(rejected: DataFrame) -> None:
    """Strict mode: raise when any weight or start value was not an integer."""
    sample = rejected.limit(3).collect()
    if sample:
        shown = ", ".join(repr(row["line"][:80]) for row in sample)
        raise RejectedGraphLinesError(f"graph file has unparsable values: {shown}")


def graph_file_lines(
    vertices: DataFrame | None = None,
    edges: DataFrame | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Render tables as graph-file lines (the inverse of :func:`graph_file`).

    ``vertices`` has ``id``; ``edges`` has ``src, dst, weight``; ``starts``
    has ``id, start``.  Ids are written as text; each row becomes one line.
    The format cannot express a null, so rows with a null field are skipped
    (a null-target edge leads nowhere and a null-source edge is never sent).
    """
    parts: list[DataFrame] = []
    if edges is not None:
        parts.append(
            edges.dropna(subset=["src", "dst", "weight"]).select(
                F.concat_ws(
                    "\t",
                    F.col("src").cast("string"),
                    F.col("dst").cast("string"),
                    F.col("weight").cast("string"),
                ).alias("line")
            )
        )
    if vertices is not None:
        parts.append(vertices.dropna(subset=["id"]).select(F.col("id").cast("string").alias("line")))
    if starts is not None:
        parts.append(
            starts.dropna(subset=["id", "start"]).select(
                F.concat_ws("\t", F.col("id").cast("string"), F.col("start").cast("string")).alias(
                    "line"
                )
            )
        )
    if not parts:
        raise ValueError("nothing to render")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
