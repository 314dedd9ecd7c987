"""Vertex programs and combiners written in Python (pandas) instead of Spark columns.

Spark still partitions, shuffles and joins everything; only the per-vertex
``compute`` runs in Python, on Arrow batches via
``mapInArrow``.  Prefer column programs
(:class:`~vertexloom.operators.superstep.VertexProgram`): they stay inside
whole-stage code generation.

``compute(frame, step)`` receives a batch of vertices with their old state,
``inbox`` and ``has_mail``, and returns the new state and ``active`` for the same
rows.  It can mail any vertex through the program's ``outbox`` column.  Messages
along out-edges, and what replaces an out-edge, are column expressions over the state
it returned, since a hub's edges are spread over many tasks.  A
:class:`~vertexloom.operators.combiners.PythonCombiner` folds mail with Python code too.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vertexloom.operators import superstep as ss

NULLABLE_INTEGERS = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


def exact_frame(batch: pa.RecordBatch) -> pd.DataFrame:
    """The batch in pandas, with integers beside nulls left as integers, also in structs and lists."""
    nested = [f.name for f in batch.schema if pa.types.is_nested(f.type)]
    frame = batch.drop_columns(nested).to_pandas(types_mapper=NULLABLE_INTEGERS.get)
    for name in nested:
        frame[name] = pd.Series(batch.column(name).to_pylist(), dtype=object)
    return frame


@dataclass
class PandasVertexProgram(ss.VertexProgram):
    """A vertex program whose update is a pandas function.

    ``compute(frame, step)`` gets columns ``id``, the state columns,
    ``active``, ``inbox`` and ``has_mail`` and must return a frame with
    ``id``, the state columns and ``active``, row for row.
    """

    compute: Callable[[pd.DataFrame, int], pd.DataFrame] | None = None

    def apply(self, joined: DataFrame, step: int, carry: Sequence[str]) -> DataFrame:
        names = ["id", *self.state, "active", *carry]
        schema = T.StructType([joined.schema[n] for n in names])
        compute = self.compute
        computed = [*self.state, "active"]

        def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = compute(exact_frame(batch), step)
                columns = [
                    pa.array(out[name], batch.schema.field(name).type, from_pandas=True) if name in computed else batch.column(name)
                    for name in names
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

        return joined.mapInArrow(run_batches, schema)
