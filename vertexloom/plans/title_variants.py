"""Titles and link texts that miss another title only by case, padding or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.plans.articles import dump_lines, link_graph_of
from vertexloom.session import read_table

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def caseless(text: str) -> str:
    """Equal for texts that match without regard to case, padding and composed or decomposed form."""
    folded = unicodedata.normalize("NFD", text.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def caseless_key(text: Column) -> Column:
    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(caseless, na_action="ignore")

    return key(text)


def title_variants(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Texts that are alike another title: ``text, is_title, near_title, links, sources``.

    ``titles`` has distinct ``id``, ``links`` has ``src, dst`` for each link.  ``near_title`` is the
    smallest other title alike the text.
    """
    # Links are counted by text first, so a hub is one row from there on.
    counts = links.groupBy(F.col("dst").alias("text")).agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("sources"))
    known = titles.select(F.col("id").alias("text"), F.lit(True).alias("is_title"))
    texts = known.join(counts, "text", "full").withColumn("key", caseless_key(F.col("text")))
    place = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    # The two smallest titles are enough: a title that is the smallest is near the second.
    near = (
        titles.select("id", caseless_key(F.col("id")).alias("key"))
        .withColumn("place", place)
        .where("place <= 2")
        .groupBy("key")
        .agg(F.min("id").alias("first"), F.max("id").alias("second"))
    )
    near_title = F.when(F.col("text") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return (
        texts.join(near, "key")
        .withColumn("near_title", near_title)
        .where("near_title <> text")
        .select(
            "text",
            F.coalesce("is_title", F.lit(False)).alias("is_title"),
            "near_title",
            F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
            F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"),
        )
    )


def dump_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Near misses among the titles and links of a dump and its imported lines."""
    lines = dump_lines(spark, folder).unionByName(read_table(spark, folder, "dump_imports").select("line"))
    graph = link_graph_of(lines)
    return title_variants(graph.vertices, graph.edges)
