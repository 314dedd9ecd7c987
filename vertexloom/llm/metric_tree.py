"""Exact search for the highest inner products with M-trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.llm.ranking import unit_hash
from vertexloom.session import read_table, stash

SCALE = 1024
TREE_ROWS = 8192
QUERY_BLOCK = 2048
PAGE_ROWS = 64

PAGES = (
    "dims int, tree int, page int, leaf boolean, ids array<long>, vectors binary, "
    "to_parent binary, radii binary, reach double"
)
FOUND = "query_id long, vec_id long, score long"


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> Iterator[dict]:
    """The pages of an M-tree over integer vectors, the root first (page 0).

    Inner products become distances by one more coordinate, which gives all
    vectors the same length: the larger a query's product with a vector, the
    nearer they are.  ``reach`` is that length's square.  A leaf page holds up
    to ``PAGE_ROWS`` vectors, an inner page its children's pivots with their
    covering radii; both hold each entry's distance to the page's own pivot.
    """
    real = vectors.astype(np.float64)
    squares = (real * real).sum(1)
    reach = float(squares.max())
    points = np.column_stack([real, np.sqrt(np.maximum(reach - squares, 0))])
    draw, pages = np.random.default_rng(1), 1
    waiting = [(0, np.arange(len(ids)), points[0])]
    while waiting:
        page, rows, pivot = waiting.pop()
        row = {"page": page, "leaf": len(rows) <= PAGE_ROWS, "reach": reach, "radii": b""}
        if row["leaf"]:
            held, members = points[rows], ids[rows]
            row["vectors"] = vectors[rows].astype("<i8").tobytes()
        else:
            held = points[draw.choice(rows, min(PAGE_ROWS, -(-len(rows) // PAGE_ROWS) + 1), replace=False)]
            apart = (points[rows] ** 2).sum(1)[:, None] - 2 * points[rows] @ held.T + (held**2).sum(1)
            nearest = apart.argmin(1)
            if (nearest == nearest[0]).all():  # equal vectors are dealt out evenly
                nearest = np.arange(len(rows)) % len(held)
            groups = [rows[nearest == i] for i in range(len(held))]
            held, groups = held[[len(g) > 0 for g in groups]], [g for g in groups if len(g)]
            radii = [np.sqrt(((points[g] - p) ** 2).sum(1)).max() for g, p in zip(groups, held)]
            members = np.arange(pages, pages + len(groups))
            pages += len(groups)
            waiting += zip(members.tolist(), groups, held)
            row |= {"vectors": held.tobytes(), "radii": np.array(radii).tobytes()}
        row |= {"ids": members, "to_parent": np.sqrt(((held - pivot) ** 2).sum(1)).tobytes()}
        yield row


class MetricTree:
    def __init__(self, pages: pd.DataFrame):
        self.reach = float(pages["reach"].iloc[0])
        self.pages = {}
        for row in pages.itertuples():
            ids = np.asarray(row.ids, np.int64)
            vectors = np.frombuffer(row.vectors, "<i8" if row.leaf else np.float64).reshape(len(ids), -1)
            self.pages[row.page] = row.leaf, ids, vectors, np.frombuffer(row.to_parent), np.frombuffer(row.radii)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, vec_id) among all vectors but those of ``own_id``, ties to smaller ids.

        Pages wait in order of the least distance anything in them can have.
        An entry's distance is computed only if the triangle inequality, with
        its stored distance to the page's pivot, does not rule it out already.
        """
        square = float(query.astype(np.float64) @ query)
        point = np.append(query.astype(np.float64), 0.0)
        slack = 1e-9 * (square + self.reach) + 1e-6  # rounding must not rule out an equal score
        best: list[tuple[int, int]] = []  # a heap of (score, -vec_id), the worst first
        limit = math.inf  # no vector farther than this can enter

        waiting = [(0.0, 0, None)]
        while waiting and waiting[0][0] <= limit:
            _, page, pivot = heapq.heappop(waiting)
            leaf, ids, vectors, to_parent, radii = self.pages[page]
            near = np.abs(pivot - to_parent) - (0 if leaf else radii) <= limit if pivot is not None else slice(None)
            if leaf:
                scores, members = vectors[near] @ query, ids[near]
                others = members != own_id  # rows of one vec_id can be many
                scores, members = scores[others], members[others]
                for i in np.lexsort((members, -scores))[:k]:
                    found = int(scores[i]), -int(members[i])
                    if len(best) == k and found <= best[0]:
                        continue
                    (heapq.heappushpop if len(best) == k else heapq.heappush)(best, found)
                if len(best) == k:
                    limit = math.sqrt(max(square + self.reach - 2 * best[0][0], 0) + slack) + 1e-6
            else:
                apart = np.sqrt(((vectors[near] - point) ** 2).sum(1))
                for child, distance, radius in zip(ids[near].tolist(), apart.tolist(), radii[near].tolist()):
                    if distance - radius <= limit:
                        heapq.heappush(waiting, (max(distance - radius, 0.0), child, distance))
        return sorted(((score, -vec_id) for score, vec_id in best), key=lambda found: (-found[0], found[1]))


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    pages = build_pages(rows["vec_id"].to_numpy(np.int64), np.stack(rows["vector"].to_list()))
    return pd.DataFrame(pages).assign(dims=key[0], tree=key[1])[[c.split()[0] for c in PAGES.split(", ")]]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product, by exact search.

    Both tables have vec_id (long) and vector (array<long>, not null, without
    nulls); more columns are not read.  Only vectors of a query's own length
    count, and none with its vec_id.  Columns: query_id, rank (from 1), vec_id,
    score; ties go to the smaller vec_id.  Repeated queries count once, repeated
    vectors each time.

    Vectors are dealt to trees of about ``TREE_ROWS``, which are built once and
    stored as tables of pages; blocks of queries search all trees of their
    length, and the trees' best are merged.
    """
    rows = stash(vectors.select("vec_id", "vector", F.size("vector").alias("dims")), "vectors")
    asked = stash(
        queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dims")).distinct(), "queries"
    )
    trees, blocks = -(-max(rows.count(), 1) // TREE_ROWS), -(-max(asked.count(), 1) // QUERY_BLOCK)

    def dealt(column: str, parts: int):
        return F.floor(unit_hash(F.col(column), seed=31) * parts).cast("int")

    pages = stash(
        rows.withColumn("tree", dealt("vec_id", trees)).groupBy("dims", "tree").applyInPandas(_build, PAGES), "tree-pages"
    )

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    searched = asked.withColumn("block", dealt("query_id", blocks)).withColumn("tree", every(trees))

    def search(tree_pages: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tree_pages):
            tree = MetricTree(tree_pages)
            for query_id, query in zip(own["query_id"], own["vector"]):
                found += [(query_id, vec_id, score) for score, vec_id in tree.search(query_id, np.asarray(query), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "tree", "block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pages.withColumn("block", every(blocks))
        .groupBy(*keys)
        .cogroup(searched.groupBy(*keys))
        .applyInPandas(search, FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, components in 1/1024."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    )
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), 10)
