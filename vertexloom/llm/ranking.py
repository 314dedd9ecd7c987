"""Exact global ranks without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vertexloom.session import default_partitions

SLICES_PER_PARTITION = 8


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A hash of the columns as a number spread evenly over [0, 1)."""
    hashed = F.xxhash64(F.lit(seed), *columns)
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def with_ranks(rows: DataFrame, group: list[str], position: str, ties: list[str]) -> DataFrame:
    """Add ``rank`` (long, from 0) and ``group_rows`` (long) within each group.

    ``position`` must lie in [0, 1) and be spread roughly evenly over each
    group; rows are ranked by it, then by ``ties``.  The unit interval is cut
    into slices, so that a group of any size is sorted by many tasks: a slice's
    first rank is the number of its group's rows in lower slices.  Null is a
    group like any other.  ``rows`` is read twice and should be stored.
    """
    slices = default_partitions(rows.sparkSession) * SLICES_PER_PARTITION
    keys = [F.struct(F.lit(0), *[F.col(c) for c in group]).alias("__group"), F.col("__slice")]
    sliced = rows.withColumn("__slice", F.floor(F.col(position) * slices).cast("int"))
    in_group = Window.partitionBy("__group")
    starts = (
        sliced.groupBy(*keys)
        .agg(F.count("*").alias("__rows"))
        .select(
            F.xxhash64(F.to_json("__group")).alias("__key"),
            "__slice",
            (
                F.sum("__rows").over(in_group.orderBy("__slice").rowsBetween(Window.unboundedPreceding, 0))
                - F.col("__rows")
            ).alias("__before"),
            F.sum("__rows").over(in_group).alias("group_rows"),
        )
    )
    in_slice = Window.partitionBy("__key", "__slice").orderBy(position, *ties)
    return (
        sliced.withColumn("__key", F.xxhash64(F.to_json(keys[0])))
        .withColumn("__in_slice", F.row_number().over(in_slice) - 1)
        .join(starts, ["__key", "__slice"])
        .withColumn("rank", F.col("__before") + F.col("__in_slice"))
        .drop("__key", "__slice", "__in_slice", "__before")
    )
