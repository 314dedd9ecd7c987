"""Message combiners: how all messages to one vertex fold into its inbox.

A combiner must be associative and commutative with its default as the
identity, because Spark folds map-side (partial aggregation) before the
shuffle and merges the partial results after it.  That map-side fold is what
keeps a hub vertex that receives a large share of all messages from landing
in one task.

Message rows may stand for several identical messages (``copies``), since
repeated edges are stored once with a multiplicity; ``prepare`` turns one
such row into the value it contributes to the fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Any, Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


@dataclass(frozen=True)
class Combiner:
    """An aggregate over message values plus the inbox of a vertex with no mail.

    ``prepare(value, copies)`` maps one message row to the value entering the fold,
    ``fold(column)`` is a Spark aggregate expression, and ``default`` is the
    inbox of a vertex without mail.
    """

    name: str
    prepare: Callable[[Column, Column], Column]
    fold: Callable[[Column], Column]
    default: Column

    def aggregate(self, value: Column, copies: Column) -> Column:
        return self.fold(self.prepare(value, copies))


def sum_of(default: float | int = 0.0) -> Combiner:
    """Sum of message values; repeated messages count each time."""
    return Combiner("sum", lambda v, c: v * c, F.sum, F.lit(default))


def min_of() -> Combiner:
    """Least message value; the default (no mail) is null, standing for infinity."""
    return Combiner("min", lambda v, c: v, F.min, F.lit(None))


def max_of() -> Combiner:
    """Greatest message value; null without mail."""
    return Combiner("max", lambda v, c: v, F.max, F.lit(None))


def count_of() -> Combiner:
    """Number of messages received."""
    return Combiner("count", lambda v, c: c, F.sum, F.lit(0).cast("bigint"))


@dataclass(frozen=True)
class PagedList:
    """Whole-inbox delivery: a vertex receives every message value, not a pre-combined one.

    Messages to one vertex are delivered as lists ("pages") of at most
    ``page_size`` values, so no single row ever holds the inbox of a hub.
    ``reduce_page`` is the vertex's own fold over one list (for example
    ``aggregate(values, 0D, (a, x) -> a + x)``); ``merge`` is the aggregate
    that joins the page results, and ``default`` the inbox without mail.
    """

    name: str
    reduce_page: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    default: Column
    page_size: int = 4096


def summed_lists(page_size: int = 4096) -> PagedList:
    """Deliver whole lists of double messages and sum them at the vertex."""
    return PagedList(
        "list_sum",
        lambda values: F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x),
        F.sum,
        F.lit(0.0),
        page_size,
    )


# Targets whose partial folds a task holds before it passes them on.
HELD_TARGETS = 100_000


@dataclass(frozen=True)
class PythonCombiner:
    """User-written fold of messages into an accumulator of named fields.

    ``fields`` is a DDL list such as ``"n bigint, total bigint"``; the
    accumulator is a tuple in that order.  ``zero()`` starts a fold,
    ``fold(acc, value)`` adds one message and ``merge(a, b)`` joins two
    accumulators; ``merge`` must be associative and commutative.  Struct messages
    arrive as dicts, integers are exact, and null messages are not folded.  The inbox is a
    struct of the fields.

    Each task folds its messages per target first, so a hub costs a few partial
    values per task; these are shuffled on the target, sorted and merged as a stream.
    """

    fields: str
    zero: Callable[[], tuple]
    fold: Callable[[tuple, Any], tuple]
    merge: Callable[[tuple, tuple], tuple]

    @property
    def default(self) -> Column:
        fields = T.StructType.fromDDL(self.fields).fields
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(self.zero(), fields)])

    def _repeated(self, value: Any, copies: int) -> tuple:
        """The fold of ``copies`` equal messages, by doubling."""
        found, power = self.zero(), self.fold(self.zero(), value)
        while copies:
            if copies & 1:
                found = self.merge(found, power)
            copies >>= 1
            power = self.merge(power, power) if copies else power
        return found

    def combine(self, messages: DataFrame) -> DataFrame:
        """Fold ``dst, value, copies`` per target: ``dst, folded``."""
        folded = T.StructType.fromDDL(self.fields)
        schema = T.StructType([messages.schema["dst"], T.StructField("folded", folded)])
        names = folded.names

        def batch_of(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
            dsts, accs = [r[0] for r in rows], [dict(zip(names, r[1])) for r in rows]
            return pa.RecordBatch.from_arrays([pa.array(dsts, kind.field("dst").type), pa.array(accs, arrow)], names=["dst", "folded"])

        def fold_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            accs: dict = {}
            for batch in batches:
                for dst, value, copies in zip(*[batch.column(c).to_pylist() for c in ("dst", "value", "copies")]):
                    if copies == 1:
                        accs[dst] = self.fold(accs[dst] if dst in accs else self.zero(), value)
                    else:
                        accs[dst] = self.merge(accs[dst] if dst in accs else self.zero(), self._repeated(value, copies))
                if len(accs) >= HELD_TARGETS:
                    yield batch_of(list(accs.items()), batch.schema)
                    accs = {}
            if accs:
                yield batch_of(list(accs.items()), batch.schema)

        def merge_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last: tuple | None = None
            for batch in batches:
                rows = zip(batch.column("dst").to_pylist(), batch.column("folded").to_pylist())
                done = []
                for dst, group in groupby(rows, key=lambda row: row[0]):
                    if last is not None and last[0] != dst:
                        done.append(last)
                        last = None
                    acc = self.zero() if last is None else last[1]
                    for _, held in group:
                        acc = self.merge(acc, tuple(held[n] for n in names))
                    last = (dst, acc)
                yield batch_of(done, batch.schema)
            if last is not None:
                yield batch_of([last], batch.schema)

        arrow = to_arrow_type(folded)
        partial = messages.where("dst is not null and value is not null").mapInArrow(fold_messages, schema)
        return partial.repartition("dst").sortWithinPartitions("dst").mapInArrow(merge_folds, schema)
