"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams by token combinations."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations as choices

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.llm.ranking import unit_hash
from vertexloom.llm.text_hashes import U, mixed, shingles, text_bytes
from vertexloom.llm.word_tokens import by_size
from vertexloom.operators.components import connected_components
from vertexloom.session import read_table, stash

WIDTH = 5
SIMILARITY = 75  # hundredths
PREFIX = 48
# Two linked texts share at least so many tokens of their prefixes, but for a chance of 1e-13.
SHARED = 12
RARE = 16
# Combinations hold so many tokens if no token is in more than COMBINED_ROWS texts, one more for four times as many.
COMBINED, COMBINED_ROWS, MOST_COMBINED = 3, 1 << 14, 8
# Linked texts share no combination with a chance of exp(-CHANCES) at most.
CHANCES = 16.5
# Texts of up to so many n-grams are indexed by all parts that a linked one can share: at most 67.
SHORT = 11
# Numbers held at once while a text's combinations are made.
HELD = 1 << 18
# About so many texts are compared at once, and so many n-grams (32 MB) at most: one
# with more than TEXT_TOKENS counts as several texts (its load).
GROUP_ROWS = 2048
TEXT_TOKENS = 2048


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in by_size(whole, "text")):
        data, borders = text_bytes(batch.column("text"))
        found = [shingles(data[a:b], WIDTH) for a, b in zip(borders, borders[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in found], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mixed(s))) >> 1 if len(s) else None for s in found], pa.int64()),
                pa.array([s[:PREFIX].view(np.int64) for s in found], pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "whole", "prefix"],
        )


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in by_size(whole, "text")):
        data, borders = text_bytes(batch.column("text"))
        found = [shingles(data[a:b], WIDTH) for a, b in zip(borders, borders[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in found], pa.binary())], names=["doc_id", "tokens"]
        )


@lru_cache(1 << 16)
def tries(size: int, length: int) -> int:
    """The number of combinations for a text of ``size`` n-grams, if each holds ``length`` tokens.

    If c of the u n-grams of two linked texts are in both, the first ``length`` in a random order are
    all in both with a chance of C(c, length) / C(u, length).  That is least for the smallest u and c
    possible.  One text of the pair has more than ``SHORT`` n-grams.
    """
    least = max(size, SHORT + 1)
    chance = min(
        math.comb(-(-u * SIMILARITY // 100), length) / math.comb(u, length) for u in range(least, least + 4)
    )
    return math.ceil(CHANCES / chance)


def combinations(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the token combinations under which a text with these n-grams is indexed.

    Each combination has a random order of its own and holds the text's first ``length``
    tokens in it.  They come from all of the text, not from its prefix: the prefixes of
    a text and of a longer copy reach to different hashes and have less in common.
    """
    count, step, found = tries(len(tokens), length), max(1, HELD // len(tokens)), []
    for start in range(1, count + 1, step):
        key = mixed(np.arange(start, min(start + step, count + 1), dtype=np.uint64))
        places = mixed(tokens[None] ^ key[:, None])
        first = np.sort(np.partition(places, length - 1, axis=1)[:, :length], axis=1)
        for place in range(length):
            key = mixed(key * U(31) + first[:, place])
        found.append(key)
    return np.concatenate(found)


@lru_cache(None)
def _places(count: int, least: int) -> list[np.ndarray]:
    return [np.array(list(choices(range(count), size))) for size in range(least, count + 1)]


def large_parts(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all sets of these tokens that hold at least 0.75 of a text's ``size`` n-grams.

    What two linked texts have in common is such a set for both.
    """
    spread = mixed(tokens)
    places = _places(len(tokens), -(-size * SIMILARITY // 100))
    return mixed(np.concatenate([np.bitwise_xor.reduce(spread[chosen], axis=1) for chosen in places]))


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, size, frequent in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "n_shingles", "frequent")]):
            found = large_parts(np.array(frequent, np.int64).view(np.uint64), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), *[pa.array(np.full(len(found), x, np.int64)) for x in (doc_id, 1)]],
                names=["key", "doc_id", "load"],
            )


def _combined(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in by_size(whole, "text")):
        data, borders = text_bytes(batch.column("text"))
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), borders, borders[1:]):
            tokens = shingles(data[a:b], WIDTH)
            if 100 * len(tokens) >= SIMILARITY * (SHORT + 1):
                found = combinations(tokens, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.view(np.int64)),
                        *[pa.array(np.full(len(found), x, np.int64)) for x in (doc_id, -(-len(tokens) // TEXT_TOKENS))],
                    ],
                    names=["key", "doc_id", "load"],
                )


def linked_pairs(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the sets as all links among them would: a spanning forest."""
    sizes = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[token] > 1
    token, owner = np.unique(token[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [start, start + 4096])
        held = np.zeros((len(sets), min(4096, int(token[b - 1]) - start + 1)), np.float32)
        held[owner[a:b], token[a:b] - start] = 1
        common += held @ held.T
    linked = 100 * common >= SIMILARITY * (sizes[:, None] + sizes[None] - common)
    waiting, free, found = [], np.ones(len(sets), bool), []
    for start in range(len(sets)):
        if free[start]:
            waiting, free[start] = [start], False
        while waiting:
            one = waiting.pop()
            others = np.flatnonzero(linked[one] & free)
            free[others] = False
            found += [(one, int(other)) for other in others]
            waiting += others.tolist()
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each group; rows come sorted by group."""
    key, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        found = linked_pairs(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[pair[end]] for pair in found], pa.int64()) for end in (0, 1)], names=["a", "b"]
        )

    for batch in batches:
        rows = zip(*[batch.column(c).to_pylist() for c in ("key", "part", "doc_id", "tokens")])
        for group, part, doc_id, tokens in rows:
            if (group, part) != key:
                yield links()
                key, ids, sets = (group, part), [], []
            ids.append(doc_id)
            sets.append(np.frombuffer(tokens, np.uint64))
    yield links()


def _links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the texts that meet in a part of a group: (key, part, doc_id) gives (a, b)."""
    # The texts that meet others grow with the corpus, so their ids are never broadcast.
    met = groups.select("doc_id").distinct().hint("merge")
    sets = texts.join(met, "doc_id", "left_semi").mapInArrow(_tokens, "doc_id long, tokens binary")
    return (
        groups.select("key", "part", "doc_id")
        .join(sets, "doc_id")
        .repartition("key", "part")
        .sortWithinPartitions("key", "part")
        .mapInArrow(_compared, "a long, b long")
    )


def _still_apart(long_lists: DataFrame, found: DataFrame, group_rows: int) -> DataFrame:
    """Groups in which the texts of a long list meet those that no link joins to them yet.

    ``long_lists`` has (key, texts, doc_id, load), ``found`` the components so far; ``texts`` is the
    load of a list.  In each list, the texts outside its largest component meet all others: both are dealt into parts,
    and every pair of parts is a group.  A list that is one component gives no rows.
    """
    rows = stash(
        long_lists.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "key", "texts", "doc_id", "load", F.coalesce("component", "doc_id").alias("component")
        ),
        "long-lists",
    )
    sizes = rows.groupBy("key", "component").agg(F.sum("load").alias("size"))
    split = (
        sizes.groupBy("key")
        .agg(F.max_by("component", "size").alias("largest"), (F.sum("size") - F.max("size")).alias("others"))
        .where("others > 0")
    )
    all_parts, other_parts = (F.ceil(2 * F.col(c) / group_rows) for c in ("texts", "others"))
    own = F.floor(unit_hash(F.col("key"), F.col("doc_id")) * all_parts)
    own_other = F.floor(unit_hash(F.col("doc_id"), F.col("key")) * other_parts)

    def every(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    rows = rows.join(split, "key")
    everyone = rows.select("key", "doc_id", all_parts.alias("parts"), own.alias("x"), every(other_parts).alias("y"))
    others = rows.where("component <> largest").select(
        "key", "doc_id", all_parts.alias("parts"), own_other.alias("y"), every(all_parts).alias("x")
    )
    return everyone.unionByName(others).select("key", F.expr("y * parts + x").alias("part"), "doc_id").distinct()


def near_copy_groups(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every text's number of distinct word 5-grams and its group of near copies.

    ``docs`` needs doc_id (long) and text; more columns are not read.  Two texts are
    linked if their 5-grams have a Jaccard similarity of 0.75 or more, and a
    group is what links connect.  Words are runs of non-space bytes, A to Z in
    lower case; a text with fewer than five words has one n-gram of them all, an
    empty or null one has none and no links.  Columns: doc_id, n_shingles,
    component_id (the group's smallest doc_id).  Repeated rows are all returned.

    1. Texts with equal n-gram sets are represented by one of them.
    2. A text's prefix is its first ``PREFIX`` n-grams (tokens) by hash.  Linked texts
       share at least ``SHARED`` of them.
    3. Tokens in up to ``RARE`` prefixes are indexed alone; pairs that meet there and
       can still reach ``SHARED`` are kept.
    4. Texts with ``SHARED`` or more frequent tokens are indexed by combinations of their n-grams.
       Texts of up to ``SHORT`` n-grams are indexed by every set of frequent tokens that a linked
       text can share; those near that size by both, as they can be linked to longer ones.
       Lists of a higher load than ``group_rows`` are dealt into parts at random, anew for each combination.
    5. Texts that meet are compared by their whole sets.  Only links that
       connect them are returned, so large groups do not give all their pairs.
    6. Where a longer list is not one component by then, the texts outside its largest
       component are compared with the whole list, part by part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, whole long, prefix array<long>"
    read = stash(texts.mapInArrow(_prefixes, schema), "text-prefixes")
    same = ["n_shingles", "whole"]
    firsts = stash(read.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "text-sets")
    members = read.select("doc_id", *same).join(firsts, same, "left")
    distinct = read.join(firsts.withColumnRenamed("first", "doc_id"), ["doc_id", *same], "left_semi")

    entries = distinct.select("doc_id", "n_shingles", F.explode("prefix").alias("token"))
    repeated = entries.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")
    entries = stash(entries.join(repeated, "token"), "shared-tokens")
    frequent = stash(
        entries.where(F.col("texts") > RARE)
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_list("token").alias("frequent"), F.max("texts").alias("texts")),
        "frequent-tokens",
    )

    def needed(size):
        return F.least(F.lit(SHARED), F.ceil(size * SIMILARITY / 100))

    # Rare tokens: pairs of texts by the number of tokens that they share.
    held = F.array_sort(F.collect_list(F.struct("doc_id", "n_shingles")))
    pair = F.explode(
        F.expr(
            "flatten(transform(held, (x, i) -> transform(filter(slice(held, i + 2, size(held)), "
            f"y -> 100 * least(x.n_shingles, y.n_shingles) >= {SIMILARITY} * greatest(x.n_shingles, y.n_shingles) "
            "and x.doc_id <> y.doc_id), y -> struct(x.doc_id as a, y.doc_id as b, "
            "greatest(x.n_shingles, y.n_shingles) as larger))))"
        )
    )
    met = (
        entries.where(F.col("texts") <= RARE)
        .groupBy("token")
        .agg(held.alias("held"))
        .select(pair.alias("pair"))
        .groupBy("pair.a", "pair.b", "pair.larger")
        .agg(F.count("*").alias("shared"))
    )
    more = frequent.select(F.col("doc_id").alias("a"), F.size("frequent").alias("more"))
    pairs = (
        met.join(more, "a", "left")
        .where(F.col("shared") + F.coalesce("more", F.lit(0)) >= needed(F.col("larger")))
        .select("a", "b")
    )
    stars = pairs.select(F.col("a").alias("key"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    # Frequent tokens: short texts by all large parts, longer ones by combinations.
    indexed = frequent.where(F.size("frequent") >= needed(F.col("n_shingles")))
    in_parts = indexed.where(F.col("n_shingles") <= SHORT).mapInArrow(_in_parts, "key long, doc_id long, load long")
    longer = indexed.where(100 * F.col("n_shingles") >= SIMILARITY * (SHORT + 1))
    most = longer.agg(F.max("texts")).first()[0] or 1
    length = min(COMBINED + math.ceil(math.log2(max(most / COMBINED_ROWS, 1)) / 2), MOST_COMBINED)
    whole = texts.join(longer.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    combined = stash(
        in_parts.unionByName(whole.mapInArrow(lambda batches: _combined(batches, length), "key long, doc_id long, load long")),
        "token-combinations",
    )
    lists = combined.groupBy("key").agg(F.sum("load").alias("texts"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    part = F.floor(unit_hash(F.col("key"), F.col("doc_id")) * F.ceil(F.col("texts") / group_rows))
    groups = stash(
        stars.select("key", "doc_id", *[F.lit(x).cast("long").alias(c) for c, x in (("part", -1), ("texts", 0), ("load", 1))]).unionByName(
            combined.join(lists, "key").select("key", "doc_id", part.cast("long").alias("part"), "texts", "load")
        ),
        "text-groups",
    )

    found = connected_components(_links(groups, texts), "a", "b")
    long_lists = groups.where(F.col("texts") > group_rows)
    apart = stash(_still_apart(long_lists, found, group_rows), "texts-apart")
    if not apart.isEmpty():
        known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        found = connected_components(known.unionByName(_links(apart, texts)), "a", "b")
    return members.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one text of each group of near copies is kept.

    The text with the smallest doc_id stays.  Rows that share a doc_id are one
    document and stay or go together; rows with a null doc_id stay.  All columns
    are returned unchanged.
    """
    dropped = near_copy_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_copy_groups(read_table(spark, folder, "documents"))
