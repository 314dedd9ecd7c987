"""Article-dump source: positional tab-separated lines, one article per line.

Field layout (zero-based): 0 page id, 1 title, 2 modified time
(``YYYY-MM-DDTHH:MM:SSZ``), 3 XML body, 4 onwards ignored.  The reader
never interprets quotes, so it reads the dump as text lines (or a one-column
``line`` table) rather than as CSV.

A line with fewer than four fields after dropping trailing empty fields is
rejected: it can be quarantined, or it fails the run in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.functions.links import extract_links
from vertexloom.functions.text import decode_body, field, split_fields
from vertexloom.session import spread

MIN_FIELDS = 4
MODIFIED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"  # X reads the Z as UTC, whatever the session's zone


class RejectedLinesError(ValueError):
    """Raised in strict mode when input lines cannot be parsed."""


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump stored as plain text files into a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split every line: ``line, fields (int), accepted, page_id, title, modified_text, raw_body``."""
    split = spread(lines).select("line", split_fields(F.col("line")).alias("_parts"))
    parts = F.col("_parts")
    return split.select(
        "line",
        F.size(parts).cast("int").alias("fields"),
        (F.size(parts) >= MIN_FIELDS).alias("accepted"),
        field(parts, 0).alias("page_id"),
        field(parts, 1).alias("title"),
        field(parts, 2).alias("modified_text"),
        field(parts, 3).alias("raw_body"),
    )


def accepted_articles(lines: DataFrame) -> DataFrame:
    """One row per accepted line: ``line, title, body, fields, page_id, modified_text``."""
    return (
        parse_lines(lines)
        .where("accepted")
        .select(
            "line",
            "title",
            decode_body(F.col("raw_body")).alias("body"),
            "fields",
            "page_id",
            "modified_text",
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per rejected line, repeats kept: ``line, fields``."""
    return parse_lines(lines).where(~F.col("accepted")).select("line", "fields")


def fail_on_rejected(rejected: DataFrame) -> None:
    """Strict mode: raise when any line was rejected (one bounded probe job)."""
    sample = rejected.limit(3).collect()
    if sample:
        shown = ", ".join(repr(row["line"][:80]) for row in sample)
        raise RejectedLinesError(f"dump has lines with fewer than {MIN_FIELDS} fields: {shown}")


def kept_articles(lines: DataFrame) -> DataFrame:
    """Keep one article per title: the accepted line smallest in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders exactly like
    code points.  ``min`` is computed with partial aggregation, so a title
    repeated on a large share of all lines is folded map-side before the
    shuffle.  Returns ``title, line, body, copies``.
    """
    return (
        accepted_articles(lines)
        .groupBy("title")
        .agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("copies"))
        .select("title", "line", decode_body(field(split_fields(F.col("line")), 3)).alias("body"), "copies")
    )


def modified_time(text: Column) -> Column:
    """Parse the modified-time field; null when it is not a valid time."""
    return F.try_to_timestamp(text, F.lit(MODIFIED_FORMAT))


def latest_order_key(modified: Column, line: Column) -> Column:
    """Sort key whose minimum is the newest revision: valid times before invalid
    ones, later times first, then the smallest raw line."""
    return F.struct(
        modified.isNull().alias("no_time"),
        F.coalesce(-F.unix_micros(modified), F.lit(0)).alias("neg_micros"),
        line.alias("line"),
    )


def latest_revisions(lines: DataFrame) -> DataFrame:
    """Per title the most recently modified accepted line:
    ``title, page_id, modified, line``."""
    articles = accepted_articles(lines).withColumn("modified", modified_time(F.col("modified_text")))
    return (
        articles.groupBy("title")
        .agg(
            F.min(
                F.struct(
                    latest_order_key(F.col("modified"), F.col("line")).alias("key"),
                    F.col("page_id"),
                    F.col("modified"),
                )
            ).alias("best")
        )
        .select("title", "best.page_id", "best.modified", F.col("best.key.line").alias("line"))
    )


def article_links(kept: DataFrame, *others: str) -> DataFrame:
    """Extract links of kept articles: ``title, links, malformed, null_body, copies`` and the ``others`` as they are."""
    parsed = kept.select(
        "title",
        "copies",
        F.col("body").isNull().alias("null_body"),
        extract_links(F.col("body")).alias("parsed"),
        *others,
    )
    return parsed.select(
        "title", "parsed.links", "parsed.malformed", "null_body", "copies", *others
    )
