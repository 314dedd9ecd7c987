"""How far the sources of each language differ in the words they use, and by which words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexloom.llm.text_hashes import NO_LETTERS, U, hashes_between, mixed, words_of
from vertexloom.llm.word_tokens import by_size
from vertexloom.session import read_table, stash

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LEAST_DOCUMENTS = 10
MOST_LISTED = 10
BATCH_BYTES = 1 << 24
# Terms are dealt into blocks with about so many (source, term) counts each; a block is compared in one task.
BLOCK_COUNTS = 100_000
# Pairs of bitsets that a task ANDs at once.
PAIRS = 1 << 20


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The parts of ``data`` between these borders."""
    sizes = ends - starts
    borders = np.concatenate(([0], np.cumsum(sizes)))
    taken = data[np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(taken))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, for each source of these documents."""
    for batch in (part for whole in batches for part in by_size(whole, "text", BATCH_BYTES)):
        data, starts, ends, row = words_of(batch.column("text"), NO_LETTERS)
        if not len(starts):
            continue
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.uint64) << U(32) | source.indices.to_numpy().astype(np.uint64)
        key = mixed(hashes_between(data, starts, ends) ^ mixed(group + U(1))[row])
        order = np.argsort(key, kind="stable")
        key, row = key[order], row[order]
        changed = np.concatenate(([True], key[1:] != key[:-1]))
        firsts = np.flatnonzero(changed)
        changed[1:] |= row[1:] != row[:-1]
        one = order[firsts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("lang").take(pa.array(row[firsts])),
                batch.column("source").take(pa.array(row[firsts])),
                _strings(LOWER[data], starts[one], ends[one]),
                pa.array(np.diff(firsts, append=len(key))),
                pa.array(np.add.reduceat(changed, firsts, dtype=np.int64)),
            ],
            names=["lang", "source", "term", "n", "docs"],
        )


def share(n: str, total: str) -> str:
    """SQL for 1 + floor(10^9 * (n + 2) / total), exact for any counts."""
    return f"1 + (1000000000BD * ({n} + 2)) div {total}"


def distance(p: str, q: str) -> str:
    """SQL for floor((p - q)^2 / (p + q))."""
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _joint(block: pa.Table) -> pa.Table:
    """What the terms that two sources share add to their distance, for one block of terms.

    Rows are bitsets: the terms of a word (64 ids) that a source has equally often.  The bits
    that two of them have in common are the terms of one joint cell, which all have the
    same distance.  It is counted less what the same terms add where they are taken as
    absent from either source, as they are for the marginal sums.
    """
    block = block.sort_by([("word", "ascending"), ("source", "ascending")])
    sources = block.column("source").combine_chunks().dictionary_encode()
    source = sources.indices.to_numpy().astype(np.int64)
    word, bits, p, none = (block.column(c).to_numpy() for c in ("word", "bits", "p", "p_none"))
    bits = bits.view(np.uint64)  # of a signed number, the bits of its absolute value would be counted
    later = np.searchsorted(word, word, "right") - np.arange(len(word)) - 1
    names, sums = len(sources.dictionary), {}
    for part in np.split(np.arange(len(word)), np.flatnonzero(np.diff(np.cumsum(later) // PAIRS)) + 1):
        a = np.repeat(part, later[part])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[part]) - later[part], later[part])
        terms = np.bitwise_count(bits[a] & bits[b]).astype(np.int64)
        a, b, terms = a[terms > 0], b[terms > 0], terms[terms > 0]
        more = _apart(p[a], p[b]) - _apart(p[a], none[b]) - _apart(none[a], p[b]) + _apart(none[a], none[b])
        pairs, place = np.unique(source[a] * names + source[b], return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, terms * more)
        for pair, value in zip(pairs.tolist(), total.tolist()):
            sums[pair] = sums.get(pair, 0) + value
    pairs = np.array(list(sums), np.int64)
    return pa.Table.from_arrays(
        [
            pa.array([block.column("lang")[0].as_py()] * len(pairs), pa.string()),
            sources.dictionary.take(pa.array(pairs // names)),
            sources.dictionary.take(pa.array(pairs % names)),
            pa.array(list(sums.values()), pa.int64()),
        ],
        names=["lang", "source", "other", "value"],
    )


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_listed: int = MOST_LISTED) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``docs`` needs text, lang and source (null counts as empty); more columns are not read.
    Terms are runs of ASCII letters and characters beyond ASCII; capitals A to Z count as small
    letters.  A language keeps the terms that ``least_documents`` of its documents hold.  A term with n of
    the N occurrences of V kept terms has the share p = 1 + floor(10^9 * (n + 2) / (N + 2V)), also if n
    is 0, and two shares differ by f = floor((p - q)^2 / (p + q)).  Columns: lang, source, part, item, value, rank.

    * part ``pair``: each other source of the language, with the sum of f over all kept terms (0 without any).
    * part ``term``: the ``most_listed`` terms more frequent in the source than in the language, by f.

    Ranks start at 1, highest value first, ties by item.  Every source that occurs is
    listed, also if it has no terms.  Repeated rows count each time; no rows give none.

    Sources are compared by bitsets of the terms that each has equally often.  Terms
    that a source does not have are never listed: their sums come from the number of all
    terms and of those it has.
    """
    texts = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    counts = (
        texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    counts = stash(counts, "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"), F.count("*").alias("counts"))
    kept = stash(kept.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(
        F.count("*").alias("terms"),
        (F.sum("n_lang") + 2 * F.count("*")).alias("total_lang"),
        F.ceil(F.sum("counts") / BLOCK_COUNTS).alias("blocks"),
    )
    held = stash(counts.drop("docs").join(kept.drop("counts"), ["lang", "term"]), "source-terms")
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = texts.groupBy("lang", "source").agg(F.lit(1)).join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stash(
        groups.select(
            "lang", "source", "terms", "total_lang", (F.coalesce("size", F.lit(0)) + 2 * F.col("terms")).alias("total")
        ).withColumn("p_none", F.expr(share("0L", "total"))),
        "source-figures",
    )

    shares = held.join(groups, ["lang", "source"]).withColumns({"p": F.expr(share("n", "total")), "q": F.expr(share("n_lang", "total_lang"))})
    in_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(distance("p", "q")).alias("value"))
        .withColumn("rank", F.row_number().over(in_group))
        .where(F.col("rank") <= most_listed)
    )

    # Terms of like frequency get neighbouring ids, so that few bitsets share a word.
    in_block = Window.partitionBy("lang", "block").orderBy(F.desc("n_lang"), "term")
    ids = (
        kept.join(langs.select("lang", "blocks"), "lang")
        .withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
        .select("lang", "term", "block", (F.row_number().over(in_block) - 1).alias("id"))
    )
    bitsets = stash(
        shares.select("lang", "source", "term", "p", "p_none")
        .join(ids, ["lang", "term"])
        .groupBy("lang", "block", "source", "p", "p_none", F.floor(F.col("id") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, id % 64)")).alias("bits")),
        "term-bitsets",
    )
    joint = bitsets.groupBy("lang", "block").applyInArrow(_joint, "lang string, source string, other string, value long")
    levels = bitsets.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("held"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("p_none").alias("other_none"), "terms")
    # Taken alone, a source's terms are compared with the other's share of absent terms.
    zero = distance("p_none", "other_none")
    alone = (
        levels.join(groups.select("lang", "source", "p_none"), ["lang", "source"])
        .join(others, "lang")
        .where("source <> other")
        .select("lang", "source", "other", F.expr(f"held * ({distance('p', 'other_none')} - {zero})").alias("value"))
    )
    neither = (
        groups.select("lang", "source", "p_none")
        .join(others, "lang")
        .where("source <> other")
        .select("lang", "source", "other", F.expr(f"coalesce(terms * ({zero}), 0L)").alias("value"))
    )
    both_ways = joint.unionByName(alone)
    swapped = both_ways.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    pairs = (
        neither.unionByName(both_ways)
        .unionByName(swapped)
        .groupBy("lang", "source", "other")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
        .withColumn("rank", F.row_number().over(in_group))
    )
    return pairs.unionByName(terms)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all documents, language by language, and their telling terms."""
    return source_divergence(read_table(spark, folder, "documents"))
