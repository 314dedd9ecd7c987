"""Relational helpers of the vertex model: predicates over whole tables,
grouping entities with their messages, the tagged union of both, and lists in pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vertexloom.operators.combiners import Combiner
from vertexloom.operators.superstep import MAX_HOT_KEYS


def exists(predicate: Column) -> Column:
    """Aggregate: does any row satisfy ``predicate``?  False on no rows; a null
    predicate counts as false."""
    return F.coalesce(F.bool_or(F.coalesce(predicate, F.lit(False))), F.lit(False))


def forall(predicate: Column) -> Column:
    """Aggregate: do all rows satisfy ``predicate``?  True on no rows; a null
    predicate counts as false."""
    return F.coalesce(F.bool_and(F.coalesce(predicate, F.lit(False))), F.lit(True))


def any_row(df: DataFrame, predicate: Column) -> bool:
    """Scalar form of :func:`exists` (one distributed aggregate)."""
    return bool(df.agg(exists(predicate).alias("r")).collect()[0]["r"])


def all_rows(df: DataFrame, predicate: Column) -> bool:
    """Scalar form of :func:`forall`."""
    return bool(df.agg(forall(predicate).alias("r")).collect()[0]["r"])


def tagged_union(vertex_rows: DataFrame, message_rows: DataFrame) -> DataFrame:
    """Union of entity rows (``key``) and message rows (``key, value``) into
    ``key, kind, value`` with ``kind`` 'vertex' or 'message'; repeats kept."""
    value_type = message_rows.schema["value"].dataType
    vertices = vertex_rows.select("key", F.lit("vertex").alias("kind"), F.lit(None).cast(value_type).alias("value"))
    messages = message_rows.select("key", F.lit("message").alias("kind"), "value")
    return vertices.unionByName(messages)


def asymmetric_group_of(
    entities: DataFrame, messages: DataFrame, combiner: Combiner, *, count: bool = False
) -> DataFrame:
    """Per key seen on either side: at most one entity and the fold of its messages.

    ``entities`` has ``key`` plus entity columns; ``messages`` has ``key,
    value``.  Returns ``key, entity (struct or null), has_entity, combined``
    (the combiner's default without messages) and, with ``count``,
    ``messages``.  Where several entities share a key the smallest (by its
    columns in order) is kept, so the pick does not depend on partitioning.
    Both sides are folded map-side before their shuffle, so a hot key costs
    one partial row per task; the result is a full outer join on the key.
    """
    entity_cols = [c for c in entities.columns if c != "key"]
    ents = (
        entities.groupBy("key")
        .agg(F.min(F.struct(*entity_cols)).alias("entity"))
        .withColumn("_ent", F.lit(True))
    )
    aggs = [combiner.aggregate(F.col("value"), F.lit(1)).alias("_combined")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    folded = messages.groupBy("key").agg(*aggs)
    joined = ents.join(folded, "key", "full_outer")
    cols = [
        "key",
        "entity",
        F.coalesce("_ent", F.lit(False)).alias("has_entity"),
        F.coalesce(F.col("_combined"), combiner.default).alias("combined"),
    ]
    if count:
        cols.append(F.coalesce("_n", F.lit(0)).cast("bigint").alias("messages"))
    return joined.select(*cols)


def paged_lists(keys: DataFrame, rows: DataFrame, page_size: int = 10_000) -> DataFrame:
    """The values of each key in lists of bounded length: ``id, page, values``.

    ``keys`` has unique ``id``, ``rows`` has ``id, value``.  Every non-null value of a key is in
    one of its pages, each sorted and of at most ``page_size`` values; a key without
    values has one empty page.  The rows of frequent keys are dealt into groups first, so
    that no task gets a whole hub.
    """
    rows = rows.where("id is not null and value is not null").withColumn("row", F.monotonically_increasing_id())
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    # At most MAX_HOT_KEYS keys can have more rows than this, so their list can be broadcast.
    group_rows = max(page_size, -(-rows.count() // MAX_HOT_KEYS))
    hot = counts.where(F.col("count") > group_rows).select("id", F.ceil(F.col("count") / group_rows).alias("groups"))
    dealt = rows.join(F.broadcast(hot), "id", "left").withColumn("groups", F.coalesce("groups", F.lit(1).cast("bigint")))
    dealt = dealt.withColumn("group", F.pmod("row", "groups"))
    place = F.row_number().over(Window.partitionBy("id", "group").orderBy("value")) - 1
    pages = (
        dealt.withColumn("page", F.floor(place / page_size) * F.col("groups") + F.col("group"))
        .groupBy("id", "group", "page")
        .agg(F.array_sort(F.collect_list("value")).alias("values"))
    )
    empty = F.array().cast(pages.schema["values"].dataType)
    return keys.select("id").join(pages, "id", "left").select(
        "id", F.coalesce("page", F.lit(0).cast("bigint")).alias("page"), F.coalesce("values", empty).alias("values")
    )
