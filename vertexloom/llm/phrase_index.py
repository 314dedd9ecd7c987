"""Benchmark passages in a corpus: a positional inverted index, and phrase and proximity search in it.

The index is a table with one row for each block of documents.  A row holds the places of every
word of the block, word by word.  A phrase is looked up from its rarest word: each place of
that word, less the word's offset in the phrase, is where the phrase may begin, and the lists of the
other words, shifted by their own offsets, leave only the true ones.  Words are runs of digits,
ASCII letters and characters beyond ASCII; capitals A to Z count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.text_hashes import NO_LETTERS_OR_DIGITS, hashes_between, words_of
from vertexloom.llm.word_tokens import by_size
from vertexloom.session import LARGE_ROWS, read_table, stash

WINDOW = 10
# Free places between the documents of a block, so that no phrase runs on from one into the next.
GAP = 64
BLOCK_BYTES = 1 << 22
# Phrases sought in one pass over the index: about 90 MB of word hashes.
MOST_PHRASES = 1_000_000

INDEX_SCHEMA = (
    "block long, docs array<struct<doc_id: long, first: long, n_words: long>>, terms binary, counts binary, places binary"
)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in (part for whole in batches for part in by_size(whole, "text", BLOCK_BYTES)):
        data, starts, ends, row = words_of(batch.column("text"), NO_LETTERS_OR_DIGITS)
        words = hashes_between(data, starts, ends)
        order = np.argsort(words, kind="stable")
        terms, counts = np.unique(words[order], return_counts=True)
        sizes = np.bincount(row, minlength=batch.num_rows)
        firsts = np.cumsum(sizes) - sizes + GAP * np.arange(batch.num_rows)
        docs = [{"doc_id": d, "first": f, "n_words": n} for d, f, n in zip(batch.column("doc_id").to_pylist(), firsts.tolist(), sizes.tolist())]
        places = (order + GAP * row[order]).astype(np.uint32)
        yield pa.RecordBatch.from_pylist(
            [{"block": block, "docs": docs, "terms": terms.tobytes(), "counts": counts.astype(np.uint32).tobytes(), "places": places.tobytes()}],
            schema=pa.schema(
                [
                    ("block", pa.int64()),
                    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("first", pa.int64()), ("n_words", pa.int64())]))),
                    *[(name, pa.binary()) for name in ("terms", "counts", "places")],
                ]
            ),
        )
        block += 1


def positional_index(docs: DataFrame) -> DataFrame:
    """The places of every word in every text, stored; one row for each block of about 4 MB of text.

    ``docs`` needs doc_id (long) and text; more columns are not read.  A null text has no words.
    Repeated rows are all indexed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return stash(texts.mapInArrow(_indexed, INDEX_SCHEMA), "phrase-index", **LARGE_ROWS)


def phrase_places(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin in a block: (phrase, place), each pair once.

    ``phrases`` has one row of word hashes for each phrase.  With ``slop``, each word may
    be so many places before or after its own.
    """
    at = np.searchsorted(terms, phrases).clip(max=max(len(terms) - 1, 0))
    held = terms[at] == phrases if len(terms) else np.zeros(phrases.shape, bool)
    whole = np.flatnonzero(held.all(1))
    at = at[whole]
    by_rarity = np.argsort(counts[at], axis=1, kind="stable")
    firsts = np.cumsum(counts, dtype=np.int64) - counts
    # A list's places in the order of (word, place), so that one search finds a place in any list.
    keys = (np.repeat(np.arange(len(terms), dtype=np.int64), counts) << 33) + places + GAP
    rows = np.arange(len(whole))
    rarest = at[rows, by_rarity[:, 0]]
    size = counts[rarest].astype(np.int64)
    found = np.repeat(rows, size)
    start = places[np.repeat(firsts[rarest] - np.cumsum(size) + size, size) + np.arange(size.sum())].astype(np.int64)
    start -= by_rarity[found, 0]
    if slop:
        found, start = np.repeat(found, 2 * slop + 1), (start[:, None] + np.arange(-slop, slop + 1)).ravel()
    for nth in range(0 if slop else 1, phrases.shape[1]):
        offset = by_rarity[found, nth]
        wanted = (at[found, offset] << 33) + start + offset + GAP
        nearest = np.searchsorted(keys, wanted - slop)
        kept = keys[nearest.clip(max=len(keys) - 1)] <= wanted + slop
        kept &= nearest < len(keys)
        found, start = found[kept], start[kept]
    both = np.unique((whole[found] << 33) + start + GAP)
    return both >> 33, (both & ((1 << 33) - 1)) - GAP


def _searched(batches: Iterator[pa.RecordBatch], shared, slop: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
            terms, places = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["places"], np.uint32)
            counts, firsts = np.frombuffer(row["counts"], np.uint32), np.array([d["first"] for d in row["docs"]])
            for items, phrases in shared.value:
                phrase, start = phrase_places(terms, counts, places, phrases, slop)
                doc = np.searchsorted(firsts, start + slop, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(doc), row["block"])),
                        pa.array(firsts[doc]),
                        pa.array([items[p] for p in phrase.tolist()], pa.string()),
                        pa.array((start - firsts[doc]).clip(0)),
                        pa.array(start - firsts[doc] + phrases.shape[1]),
                    ],
                    names=["block", "first", "item_id", "start", "end"],
                )


def _phrases(items: Iterator, window: int) -> Iterator[tuple[str, np.ndarray]]:
    """Each item's phrases: its runs of ``window`` words, or all its words if they are fewer."""
    for row in items:
        data, starts, ends, _ = words_of(pa.array([row["text"]], pa.string()), NO_LETTERS_OR_DIGITS)
        words = hashes_between(data, starts, ends)
        if len(words):
            yield row["item_id"], np.lib.stride_tricks.sliding_window_view(words, min(window, len(words)))


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """All places at which runs of ``window`` consecutive words of an item occur in the indexed texts.

    ``items`` needs item_id and text; an item with fewer words is one run, one without words none.
    Columns: block and first (which name a document of the index), item_id (string), start and end (words of
    the document, from 0, end exclusive).  ``slop`` also finds runs whose words each stand up to so many
    places before or after their own.  Items are read in groups of ``MOST_PHRASES`` runs, and each group
    is one pass over the index, so what a pass sends to the workers stays bounded.
    """
    if not 0 < window + 2 * slop <= GAP:
        raise ValueError(f"window + 2 * slop must be from 1 to {GAP}")
    spark, passes = index.sparkSession, []

    def search(group: dict[int, list[tuple[str, np.ndarray]]]) -> None:
        sent = [([i for i, p in own for _ in p], np.concatenate([p for _, p in own])) for own in group.values()]
        shared = spark.sparkContext.broadcast(sent)
        passes.append(
            index.mapInArrow(
                lambda batches: _searched(batches, shared, slop), "block long, first long, item_id string, start long, end long"
            )
        )

    group: dict[int, list[tuple[str, np.ndarray]]] = {}
    held = 0
    for item_id, phrases in _phrases(items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator(), window):
        if held and held + len(phrases) > MOST_PHRASES:
            search(group)
            group, held = {}, 0
        group.setdefault(phrases.shape[1], []).append((item_id, phrases))
        held += len(phrases)
    search(group)
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """How much of every document repeats benchmark items: doc_id, n_words, n_hit, items.

    ``n_hit`` counts the document's words that lie in a place where ``window`` consecutive words of an
    item occur, each word once; ``items`` are the ids (strings, sorted) of the items found.  Documents
    without words or matches have 0 and an empty array.  Repeated documents each have a row; repeated items
    and items with one id count once.  Empty tables give no rows or no matches.
    """
    index = positional_index(docs)
    found = find_phrases(index, items, window, slop)
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))

    def step(state, span):
        begin = F.greatest(state["at"], span["start"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), (state["hit"] + F.greatest(span["end"] - begin, F.lit(0))).alias("hit")
        )

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("hit"))
    hits = (
        found.groupBy("block", "first")
        .agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("block", "first", F.aggregate("spans", zero, step, lambda state: state["hit"]).alias("n_hit"), "items")
    )
    rows = index.select("block", F.inline("docs"))
    return rows.join(hits, ["block", "first"], "left").select(
        "doc_id",
        "n_words",
        F.least(F.coalesce("n_hit", F.lit(0)), "n_words").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words lie in them."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
