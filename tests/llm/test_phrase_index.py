"""Phrase search against a plain scan of the words, on small made-up texts."""

import hashlib
import random
import re

import pytest

from vertexloom.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, window):
    """Words of the text inside any occurrence of a window, and the items they come from."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        its = words(item)
        size = min(window, len(its))
        for i in range(len(its) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == its[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)

    def text(size):
        return " ".join(rng.choice(["a", "B", "c1", "é", "the"]) for _ in range(size))

    items = [(i, text(rng.choice([1, 3, 5, 9]))) for i in range(12)] + [(50, None), (51, ""), (52, "-- !"), (53, "É a")]
    items += [items[0], (53, "the the")]
    docs = [(i, text(rng.randrange(40)) + rng.choice(["", "--", " " + items[i % 12][1] + "!"])) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (3, docs[3][1]), (103, "the " * 5000 + items[3][1]), (104, "x" * 100_000)]
    return docs, items


@pytest.mark.parametrize("window", [2, 4, 10])
def test_overlap_equals_a_plain_scan(spark, tables, window):
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as block", "1 as first", "'y' as items")
    found = phrase_index.benchmark_overlap(frame.repartition(3), spark.createDataFrame(items, "item_id long, text string"), window)
    expected = sorted((i, *overlap(t, items, window)) for i, t in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == expected


def test_more_phrases_than_one_pass_takes(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(phrase_index, "MOST_PHRASES", 5)
    found = phrase_index.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4
    )
    expected = sorted((i, *overlap(t, items, 4)) for i, t in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == expected


def test_near_phrases_allow_words_out_of_place(spark):
    docs = [(1, "one two extra three four"), (2, "one two three four"), (3, "two one three four"), (4, "one two and so on three four"), (5, "one two"), (6, "three four")]
    index = phrase_index.positional_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    names = index.selectExpr("block", "inline(docs)")

    def found(slop):
        return {r.doc_id for r in phrase_index.find_phrases(index, items, 4, slop).join(names, ["block", "first"]).collect()}

    assert found(0) == {2}
    assert found(1) == {1, 2, 3}
    with pytest.raises(ValueError):
        found(40)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert phrase_index.benchmark_overlap(docs, items).count() == 0
    assert [tuple(r) for r in phrase_index.benchmark_overlap(one, items).collect()] == [(1, 2, 0, [])]


def test_registered_function(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    grams = {}
    for item in items:
        own = words(item.text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            grams.setdefault(tuple(own[i : i + size]), set()).add(str(item.item_id))
    expected = []
    for doc in docs:
        own, hit, found = words(doc.text), set(), set()
        for size in {len(g) for g in grams}:
            for at in range(len(own) - size + 1):
                if held := grams.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= held
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc.doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    got = phrase_index.document_benchmark_overlap(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert any(row[-1] for row in expected)
