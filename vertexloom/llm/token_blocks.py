"""Token ids on disk: one long id sequence in blocks, with Elias-Fano document boundaries."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.llm.word_tokens import TextEncoder, by_size, share_tokenizer
from vertexloom.session import LARGE_ROWS, read_table, work_dir

BLOCK_IDS = 1 << 20
SELECT_STEP = 256
END_ID = 0

BLOCK_SCHEMA = (
    "part int, block int, part_start long, n_ids long, n_docs int, ids binary, "
    "low_width int, low binary, high binary, samples binary, doc_ids array<long>"
)
BLOCK_TYPES = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64())]
    + [("n_docs", pa.int32()), ("ids", pa.binary()), ("low_width", pa.int32()), ("low", pa.binary())]
    + [("high", pa.binary()), ("samples", pa.binary()), ("doc_ids", pa.list_(pa.int64()))]
)
DOCUMENT_SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long"


class Boundaries:
    """Elias-Fano code of a rising sequence of offsets, with select.

    Each offset's low bits are stored as they are, ``low_width`` bits each; its
    high bits are a run of zeros in a bit vector that has a one for every
    offset.  That takes about 2 + log2(last offset / count) bits an offset.
    ``samples`` holds the place of every ``SELECT_STEP``-th one, so that
    ``select`` reads a short stretch of the bit vector.
    """

    def __init__(self, count: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_width, self.low, self.high, self.samples = count, low_width, low, high, samples

    @classmethod
    def encode(cls, offsets: np.ndarray) -> Boundaries:
        offsets = np.asarray(offsets, np.int64)
        count = len(offsets)
        width = max(0, int(offsets[-1] // count).bit_length() - 1) if count else 0
        ones = (offsets >> width) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        low = (offsets[:, None] >> np.arange(width)) & 1
        return cls(
            count,
            width,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SELECT_STEP].astype("<u4").tobytes(),
        )

    def _low(self, first: int, last: int) -> np.ndarray:
        """The low bits of offsets ``first`` to ``last - 1``."""
        if not self.low_width:
            return np.zeros(last - first, np.int64)
        start, end = first * self.low_width, last * self.low_width
        packed = np.frombuffer(self.low, np.uint8)[start // 8 : -(-end // 8)]
        bits = np.unpackbits(packed, bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(-1, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width))

    def select(self, index: int) -> int:
        """Offset number ``index``, read from one stretch between samples."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        samples, sample = np.frombuffer(self.samples, "<u4"), index // SELECT_STEP
        start = int(samples[sample])
        end = int(samples[sample + 1]) if sample + 1 < len(samples) else len(self.high) * 8
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[start // 8 : end // 8 + 1], bitorder="little")
        one = np.flatnonzero(bits[start % 8 :])[index % SELECT_STEP] + start
        return int(one - index) << self.low_width | int(self._low(index, index + 1)[0])

    def all(self) -> np.ndarray:
        """Every offset in order."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.count)) << self.low_width | self._low(0, self.count)


def _blocks(batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode one range of documents, in order, and cut it into blocks of whole documents."""
    encoder, part = TextEncoder(shared, keeps_space=True), TaskContext.get().partitionId()
    part_start, block = 0, 0
    for batch in batches:
        for piece in by_size(batch, "text"):
            ids, ends = encoder.encode(piece.column("text"), end_id)
            doc_ids = piece.column("doc_id").to_pylist()
            first = 0
            while first < len(ends):
                start = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_IDS, "right")))
                code = Boundaries.encode(ends[first:last] - start)
                row = {
                    "part": part,
                    "block": block,
                    "part_start": part_start,
                    "n_ids": int(ends[last - 1]) - start,
                    "n_docs": code.count,
                    "ids": ids[start : ends[last - 1]].astype("<u2").tobytes(),
                    "low_width": code.low_width,
                    "low": code.low,
                    "high": code.high,
                    "samples": code.samples,
                    "doc_ids": doc_ids[first:last],
                }
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_TYPES)
                part_start, block, first = part_start + row["n_ids"], block + 1, last


def write_token_blocks(docs: DataFrame, path: str, shared: Broadcast, end_id: int = END_ID) -> None:
    """Write the ids of all texts, in ascending doc_id order, to a new folder ``path``.

    The corpus is one sequence of unsigned 16-bit ids in which ``end_id`` ends
    each document.  It is cut into parts, one for each range of doc_ids, and
    these into blocks of at most ``BLOCK_IDS`` ids (more for a longer document); a Parquet row holds a block's
    ids and the Elias-Fano code of its documents' ends, so any store that Spark
    reaches will do and a lost task is simply run again.  A null text has the end
    id alone; null doc_ids come first; rows with one doc_id are ordered by text.
    Columns other than doc_id and text are not read.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(lambda batches: _blocks(batches, shared, end_id), BLOCK_SCHEMA).write.options(**LARGE_ROWS).parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut blocks at their documents' ends."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            code = Boundaries(*[block[c] for c in ("n_docs", "low_width", "low", "high", "samples")])
            ends = code.all()
            starts = np.concatenate(([0], ends[:-1]))
            ids = np.frombuffer(block["ids"], "<u2").astype("<u4")
            columns = [
                pa.array(np.full(len(ends), block["part"], np.int32)),
                pa.array(block["doc_ids"], pa.int64()),
                pa.array(starts + block["part_start"]),
                pa.array(ends - starts),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "part_start", "n_tokens", "ids_crc32"])


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a folder that ``write_token_blocks`` wrote.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the
    end id), ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, and so for each task of the write.
    parts = totals.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("before"))
    return (
        blocks.mapInArrow(_documents, DOCUMENT_SCHEMA)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the documents at the given places out of their blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            code = Boundaries(*[block[c] for c in ("n_docs", "low_width", "low", "high", "samples")])
            ids = np.frombuffer(block["ids"], "<u2")
            for place in block["places"]:
                start = code.select(place - 1) if place else 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["doc_ids"][place]], pa.int64()),
                        pa.array([ids[start : code.select(place)].astype(np.int32)], pa.list_(pa.int32())),
                    ],
                    names=["doc_id", "ids"],
                )


def fetch_token_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The token ids of the documents whose doc_id is in ``wanted``.

    ``path`` is a folder that ``write_token_blocks`` wrote.  Only blocks that hold a wanted
    document are opened, and of their boundaries only those of such documents are
    decoded.  Columns: doc_id, ids (with the end id).  A doc_id that was written more than once
    gives all its rows; null and unknown ones give none.
    """
    blocks = spark.read.parquet(path)
    places = (
        blocks.select("part", "block", F.posexplode("doc_ids").alias("place", "doc_id"))
        .join(wanted.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
        .groupBy("part", "block")
        .agg(F.collect_list("place").alias("places"))
    )
    return blocks.join(places, ["part", "block"]).mapInArrow(_picked, "doc_id long, ids array<int>")


def document_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as byte-level BPE ids, read the files back and report each document."""
    path = work_dir(spark, "token-blocks")
    shared = share_tokenizer(spark, "byte_bpe_50k.json")
    write_token_blocks(read_table(spark, folder, "documents"), path, shared)
    return read_token_documents(spark, path)
