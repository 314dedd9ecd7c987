"""Ranked search in a corpus: quadtrees of term weights, descended best-first for all terms at once.

The index is a table with one row for each block of documents.  A block is a grid of its terms
(rows) and documents (columns), with the weight of a term in a document where they meet.  The grid
is cut into four again and again; each cell that is not empty stores the largest weight in it,
so the terms of a query bound what any document of a range can score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.llm.text_hashes import NO_LETTERS_OR_DIGITS, U, hashes_between, words_of
from vertexloom.llm.word_tokens import by_size
from vertexloom.session import LARGE_ROWS, batch_bytes, read_table, stash

MOST_FOUND = 20
BLOCK_BYTES = 1 << 22
# What a task reads of the index at once.
READ_BYTES = 1 << 24
# Document ranges that are cut in half at once.
BEAM = 64
# Distinct terms of the queries that are answered in one pass over the index.
MOST_TERMS = 1_000_000
# Tasks whose best documents are ranked together first.
RANKED_TOGETHER = 256

PARTS = ["terms", "rows", "docs_held", "most", "quarters", "point_rows", "point_columns"]
INDEX_SCHEMA = "doc_ids array<long>, height int, " + ", ".join(f"{part} binary" for part in PARTS)


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """Put a zero before each of the lower 32 bits."""
    x = x.astype(np.uint64)
    for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << U(shift)) & U(kept)
    return x


def quadtree(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray | int]:
    """The cells of a grid, level by level: each one's largest weight and which of its quarters hold points.

    A cell with a single point is not cut further (no quarters); its row and column are kept instead.
    """
    height = max(int(rows.max()), int(columns.max())).bit_length()
    code = _spread_bits(rows) << U(1) | _spread_bits(columns)
    order = np.argsort(code)
    left = [x[order] for x in (code, rows, columns, weights)]
    cells: dict[str, list[np.ndarray]] = {part: [] for part in PARTS[3:]}
    for depth in range(height + 1):
        code, rows, columns, weights = left
        cell = code >> U(2 * (height - depth))
        firsts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        points = np.diff(firsts, append=len(cell))
        alone = points == 1
        quarter = (code >> U(max(2 * (height - depth - 1), 0))).astype(np.uint8) & 3
        held = np.bitwise_or.reduceat(np.left_shift(np.uint8(1), quarter), firsts)
        for part, found in zip(cells, (np.maximum.reduceat(weights, firsts), np.where(alone, 0, held), rows[firsts[alone]], columns[firsts[alone]])):
            cells[part].append(found)
        more = np.repeat(~alone, points)
        left = [x[more] for x in left]
        if not more.any():
            break
    kinds = (np.uint32, np.uint8, np.uint32, np.uint32)
    return {"height": height} | {part: np.concatenate(found).astype(kind) for (part, found), kind in zip(cells.items(), kinds)}


def _indexed(batches: Iterator[pa.RecordBatch], documents: int, terms_in_all: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in by_size(whole, "text", BLOCK_BYTES)):
        data, starts, ends, row = words_of(batch.column("text"), NO_LETTERS_OR_DIGITS)
        if not len(starts):
            continue
        by_id = pc.sort_indices(batch.column("doc_id"))
        column = np.empty(batch.num_rows, np.int64)
        column[by_id.to_numpy()] = np.arange(batch.num_rows)
        hashes = hashes_between(data, starts, ends)
        order = np.argsort(hashes, kind="stable")
        hashes, doc = hashes[order], row[order]
        new_term = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        firsts = np.flatnonzero(new_term | np.concatenate(([True], doc[1:] != doc[:-1])))
        times, doc = np.diff(firsts, append=len(doc)), doc[firsts]
        # Python's whole numbers do not overflow, however long the text.
        length = np.array([75 + 25 * n * documents // terms_in_all for n in np.bincount(row, minlength=batch.num_rows).tolist()])
        weight = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
        term = np.cumsum(new_term[firsts]) - 1
        held = np.bincount(term)
        # Terms in many documents come first, so most of the grid is empty.
        rows = np.empty(len(held), np.int64)
        rows[np.argsort(-held, kind="stable")] = np.arange(len(held))
        tree = quadtree(rows[term], column[doc], weight)
        tree |= {"terms": hashes[new_term], "rows": rows.astype(np.uint32), "docs_held": held.astype(np.uint32)}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch.column("doc_id").take(by_id).to_pylist()], pa.list_(pa.int64())),
                pa.array([tree["height"]], pa.int32()),
                *[pa.array([tree[part].tobytes()], pa.binary()) for part in PARTS],
            ],
            names=["doc_ids", "height", *PARTS],
        )


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in by_size(whole, "text", BLOCK_BYTES)):
        row = words_of(batch.column("text"), NO_LETTERS_OR_DIGITS)[3]
        yield pa.RecordBatch.from_arrays([pa.array([len(np.unique(row))]), pa.array([len(row)])], names=["documents", "terms"])


def ranked_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of all texts, and the number of documents with at least one term.

    ``docs`` needs doc_id (long) and text; more columns are not read.  Terms are runs of digits, ASCII
    letters and characters beyond ASCII; capitals A to Z count as small letters.  Weights depend on
    the average length of all texts, so new documents need a new index.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = texts.select("text").mapInArrow(_sizes, "documents long, terms long")
    documents, terms = sizes.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("documents", "terms")]).first()
    blocks = texts.mapInArrow(lambda batches: _indexed(batches, documents, terms), INDEX_SCHEMA)
    return stash(blocks, "ranked-index", **LARGE_ROWS), documents


class Grid:
    """One block of the index, read for searching."""

    def __init__(self, block: dict):
        kinds = dict(zip(PARTS, (np.uint64, np.uint32, np.uint32, np.uint32, np.uint8, np.uint32, np.uint32)))
        for part in set(kinds) & set(block):
            setattr(self, part, np.frombuffer(block[part], kinds[part]))
        self.height, self.doc_ids = block["height"], block["doc_ids"]
        children = np.bitwise_count(self.quarters).astype(np.int64)
        self.first_child = np.cumsum(children) - children + 1
        self.point = np.cumsum(self.quarters == 0) - 1

    def best(self, terms: np.ndarray, worth: np.ndarray, count: int, least: int) -> list[tuple[int, int]]:
        """The ``count`` highest scores of at least ``least``, as (score, column); ties to lower columns.

        A range of columns is known by the cell of each term in it.  The most promising ranges
        are halved first; a range goes once its bound is below the scores found.
        """
        at = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        present = self.terms[at] == terms
        rows, worth = self.rows[at[present]].astype(np.int64), worth[present]
        if not len(rows):
            return []
        found: list[tuple[int, int]] = []
        # Of each range: levels below it, its place among ranges of its size and its bound;
        # of each term in it: its cell (-1: none left to cut), the column of its only point (-1: unknown) and its largest weight.
        below, place, bound = np.array([self.height]), np.zeros(1, np.int64), np.zeros(1, np.int64)
        cell, column, most = self._entered(np.zeros((1, len(rows)), np.int64), np.ones((1, len(rows)), bool), rows)
        while True:
            done = below == 0
            if done.any():
                found = sorted(found + list(zip((-bound[done]).tolist(), place[done].tolist())))[:count]
            kept = ~done
            if len(found) == count:
                score, last = -found[-1][0], found[-1][1]
                kept &= (bound > score) | (bound == score) & (place << below < last) | (below == self.height)
            if not kept.any():
                return [(-score, place) for score, place in found]
            below, place, bound, cell, column, most = (x[kept] for x in (below, place, bound, cell, column, most))
            order = np.lexsort((place << below, -bound))
            now, later = order[:BEAM], order[BEAM:]
            half = np.tile([0, 1], len(now))
            now = np.repeat(now, 2)
            next_below, next_place = below[now] - 1, place[now] * 2 + half
            quarter = (rows >> next_below[:, None] & 1) * 2 + half[:, None]
            parent = cell[now]
            quarters = self.quarters[parent].astype(np.int64)
            inside = (parent >= 0) & (quarters >> quarter & 1 == 1)
            child = self.first_child[parent] + np.bitwise_count(quarters & (1 << quarter) - 1)
            entered = self._entered(np.where(inside, child, 0), inside, rows)
            stays = column[now] >> next_below[:, None] == next_place[:, None]
            next_column = np.where(stays, column[now], entered[1])
            next_most = np.where(stays, most[now], entered[2])
            next_bound = next_most @ worth
            new = np.flatnonzero((next_bound > 0) & (next_bound >= least))
            below, place, bound, cell, column, most = (
                np.concatenate((old[later], made[new]))
                for old, made in (
                    (below, next_below), (place, next_place), (bound, next_bound), (cell, entered[0]), (column, next_column), (most, next_most)
                )
            )

    def _entered(self, cell: np.ndarray, inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, column and largest weight of terms that have come to these cells."""
        alone = self.quarters[cell] == 0
        point = self.point[cell]
        own = inside & (~alone | (self.point_rows[point.clip(0)] == rows))
        column = np.where(own & alone, self.point_columns[point.clip(0)].astype(np.int64), -1)
        return np.where(own & ~alone, cell, -1), column, np.where(own, self.most[cell].astype(np.int64), 0)


def _held(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """In how many documents of each block the shared terms are."""
    for batch in batches:
        for terms, held in zip(batch.column("terms").to_pylist(), batch.column("docs_held").to_pylist()):
            _, at, own = np.intersect1d(np.frombuffer(terms, np.uint64), shared.value, assume_unique=True, return_indices=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.frombuffer(held, np.uint32)[at].astype(np.int64))], names=["term", "docs"]
            )


def _searched(batches: Iterator[pa.RecordBatch], shared, count: int) -> Iterator[pa.RecordBatch]:
    """The best documents of all blocks that this task reads, for each query."""
    best: dict[int, list[tuple[int, bool, int | None]]] = {}
    for batch in batches:
        for at in range(batch.num_rows):
            grid = Grid(batch.slice(at, 1).to_pylist()[0])
            for query, (_, terms, worth) in enumerate(shared.value):
                known = best.get(query, [])
                least = -known[-1][0] if len(known) == count else 1
                if found := grid.best(terms, worth, count, least):
                    ids = [(-score, grid.doc_ids[column] is None, grid.doc_ids[column]) for score, column in found]
                    best[query] = sorted(known + ids, key=lambda x: (x[0], x[1], x[2] or 0))[:count]
    task = TaskContext.get().partitionId()
    rows = [(query, shared.value[query][0], doc, -score, task) for query, found in best.items() for score, _, doc in found]
    yield pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
        names=["query", "item_id", "doc_id", "score", "task"],
    )


def ranked_search(index: DataFrame, documents: int, items: DataFrame, count: int = MOST_FOUND) -> DataFrame:
    """The ``count`` documents with the highest scores for each item: item_id, rank, doc_id, score.

    ``index`` and ``documents`` come from :func:`ranked_index`; ``items`` needs item_id (long) and text.  A
    document scores the sum, over the item's terms with repeats, of the term's worth (a logarithm of its
    rarity) times its weight in the document, which grows with its occurrences and falls with
    the document's length; all in whole numbers.  Documents without any of the terms are not listed.
    Equal scores go by doc_id, null last.  Repeated items count once, and of items
    with one id but different texts each has its own ranks.  Items are read in groups of about ``MOST_TERMS``
    terms, and each group is one pass over the index.
    """
    spark, found = index.sparkSession, None

    @batch_bytes(spark, READ_BYTES)
    def search(group: list[tuple[int, Counter]]) -> DataFrame:
        terms = np.unique(np.array([t for _, own in group for t in own], np.uint64))
        known = spark.sparkContext.broadcast(terms)
        held = index.select("terms", "docs_held").mapInArrow(lambda batches: _held(batches, known), "term long, docs long")
        worth = np.zeros(len(terms), np.int64)
        for term, docs in held.groupBy("term").agg(F.sum("docs")).collect():
            worth[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * docs + 1)))
        queries = []
        for item_id, own in group:
            at = np.searchsorted(terms, np.array(list(own), np.uint64))
            queries.append((item_id, terms[at], worth[at] * np.array(list(own.values()), np.int64)))
        shared = spark.sparkContext.broadcast(queries)
        rows = index.drop("docs_held").mapInArrow(
            lambda batches: _searched(batches, shared, count), "query long, item_id long, doc_id long, score long, task long"
        )
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        some = Window.partitionBy("query", F.floor(F.col("task") / RANKED_TOGETHER)).orderBy(*order)
        rows = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= count)
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
        return stash(rows.where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score"), "ranked-documents")

    group: list[tuple[int, Counter]] = []
    waiting = 0
    for item in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        data, starts, ends, _ = words_of(pa.array([item["text"]], pa.string()), NO_LETTERS_OR_DIGITS)
        own = Counter(hashes_between(data, starts, ends).tolist())
        if group and waiting + len(own) > MOST_TERMS:
            part = search(group)
            found = part if found is None else found.unionByName(part)
            group, waiting = [], 0
        group.append((item["item_id"], own))
        waiting += len(own)
    part = search(group)
    return part if found is None else found.unionByName(part)


def document_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(*ranked_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
