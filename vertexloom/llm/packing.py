"""Best-fit packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.ranking import unit_hash, with_ranks
from vertexloom.llm.word_tokens import BATCH_BYTES, TextEncoder, by_size, share_tokenizer
from vertexloom.session import read_table, stash

CAPACITY = 4096
END_ID = 1

PIECE_TYPES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    + [("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]
)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def _pieces(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, with_ids: bool, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(shared, keeps_space=False)
    for batch in batches:
        for part in by_size(batch, "text", batch_bytes):
            ids, ends = encoder.encode(part.column("text"), END_ID)
            ids = ids.astype("<u4")
            rows = []
            for doc_id, first, last in zip(part.column("doc_id").to_pylist(), [0, *ends.tolist()], ends.tolist()):
                for piece, start in enumerate(range(first, last, capacity)):
                    own = ids[start : min(start + capacity, last)]
                    rows.append((doc_id, piece, start - first, len(own), zlib.crc32(own), own if with_ids else None))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE_TYPES.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=PIECE_TYPES)


def token_pieces(
    docs: DataFrame,
    shared: Broadcast,
    capacity: int = CAPACITY,
    with_ids: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """The ids of each text and an end id, in pieces of ``capacity`` ids; the last may be shorter.

    Columns: doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32 and ids (null unless ``with_ids``).  A null text has the end
    id alone.  Columns other than doc_id and text are not read.  ``batch_bytes`` is
    how much text a worker encodes at once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(lambda batches: _pieces(batches, shared, capacity, with_ids, batch_bytes), PIECE_SCHEMA)


def best_fit_runs(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``lengths[n]`` pieces of each length n: (length, first rank, last rank + 1, first sequence, offset).

    Works in rounds over all pieces at once.  Pieces and gaps are sorted by
    size, and since both are whole numbers up to ``capacity``, equal ones form
    runs; a run of pieces is a range of ranks among its length, and a run of
    gaps a range of sequence numbers.  A round goes down the lengths from the
    longest and gives each run of pieces the runs of its successor, the
    smallest gap that still holds it.  Where pieces compete for gaps, the lower
    ranks take them.  A gap takes as many pieces of one length as it holds
    before what remains of it comes up for shorter ones; pieces without a gap
    open new sequences.  The work depends on ``capacity`` and not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of (first sequence, count)
    sizes: list[int] = []
    opened = 0

    def put(size: int, run: tuple[int, int]) -> None:
        if size and run[1]:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append(run)

    for length in sorted(lengths, reverse=True):
        rank, count = 0, lengths[length]
        while rank < count:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, free = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            else:
                size, first, free = capacity, opened, -(-(count - rank) // (capacity // length))
                opened += free
            # As many whole layers of pieces as the gaps hold and the pieces fill.
            used = free
            for _ in range(size // length):
                taken = min(used, count - rank)
                if not taken:
                    break
                runs.append((length, rank, rank + taken, first, capacity - size))
                put(size, (first + taken, used - taken))
                rank, used, size = rank + taken, taken, size - length
            put(size, (first, used))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in it, in as few sequences as best fit needs.

    ``pieces`` needs a column length from 1 to ``capacity``, must be stored (it
    is read more than once) and keeps its columns; those named sequence_id or
    offset are replaced.  Every piece gets a place, repeated rows included, and
    sequences have no gaps between pieces.  No pieces give no rows.

    Only the number of pieces of each length reaches the driver, ``capacity``
    numbers at most.  Its answer is a table of runs, a few for each length.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counted = pieces.groupBy("length").count().collect()
    runs = best_fit_runs({row["length"]: row["count"] for row in counted}, capacity)
    spark = pieces.sparkSession
    table = spark.createDataFrame(
        runs or [(0, 0, 0, 0, 0)], "length long, from_rank long, to_rank long, first_sequence long, offset long"
    )
    by_length = table.groupBy("length").agg(
        F.array_sort(F.collect_list(F.struct("from_rank", "to_rank", "first_sequence", "offset"))).alias("runs")
    )
    keys = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    placed = pieces.withColumn("__place", unit_hash(*[F.col(c) for c in keys]))
    ranked = with_ranks(placed, ["length"], "__place", keys)
    run = F.get(F.filter("runs", lambda r: (F.col("rank") >= r["from_rank"]) & (F.col("rank") < r["to_rank"])), F.lit(0))
    return (
        ranked.join(F.broadcast(by_length), "length")
        .withColumn("__run", run)
        .withColumn("sequence_id", F.col("__run.first_sequence") + F.col("rank") - F.col("__run.from_rank"))
        .withColumn("offset", F.col("__run.offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row for each piece."""
    shared = share_tokenizer(spark, "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), shared, with_ids=False)
    return pack(stash(pieces.drop("ids"), "token-pieces"))
