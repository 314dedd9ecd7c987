"""Ranked search against scoring every document, on small made-up texts and a small corpus."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from vertexloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, items, count=20):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in set(items):
        scores = []
        for doc_id, own in counts:
            score = 0
            for term, times in Counter(terms(text)).items():
                if tf := own[term]:
                    m = 75 + 25 * own.total() * n // total
                    worth = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                    score += times * worth * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


def test_quadtree_keeps_every_point():
    rng = np.random.default_rng(1)
    cells = rng.choice(50 * 30, 400, replace=False)
    rows, columns, weights = cells // 30, cells % 30, rng.integers(1, 100, 400)
    tree = ranked_search.quadtree(rows, columns, weights)
    assert tree["most"][0] == weights.max()
    assert (tree["quarters"] == 0).sum() == 400
    assert sorted(zip(tree["point_rows"].tolist(), tree["point_columns"].tolist())) == sorted(zip(rows.tolist(), columns.tolist()))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(9)
    names = [chr(97 + i // 20) + chr(97 + i % 20) for i in range(300)] + ["É", "42"]

    def text(size):
        return " ".join(names[min(int(rng.expovariate(0.03)), len(names) - 1)] for _ in range(size))

    docs = [(i, text(rng.randrange(50))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)]  # more ties than are listed
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, text(20_000)), (2004, "x" * 100_000)]
    rng.shuffle(docs)
    items = [(i, text(rng.randrange(1, 30)).title()) for i in range(20)]
    items += [(20, docs[7][1]), (21, None), (22, ""), (23, "nowhere"), (24, "aa aa aa É 42"), items[0], (25, dict(docs)[7])]
    return docs, items


@pytest.mark.parametrize("beam", [1, 64])
def test_search_equals_scoring_all(spark, tables, monkeypatch, beam):
    monkeypatch.setattr(ranked_search, "BEAM", beam)
    monkeypatch.setattr(ranked_search, "MOST_TERMS", 100 * beam)
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as rank").repartition(3)
    found = ranked_search.ranked_search(*ranked_search.ranked_index(frame), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == scored(docs, items)


def test_empty_tables(spark):
    none, nothing = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.ranked_search(*ranked_search.ranked_index(none), item).count() == 0
    assert ranked_search.ranked_search(*ranked_search.ranked_index(one), nothing).count() == 0
    assert ranked_search.ranked_search(*ranked_search.ranked_index(one), item).count() == 1


def test_registered_function(spark, small):
    docs, items = (spark.read.parquet(f"{small}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = ranked_search.document_ranked_search(spark, small)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == scored([(d.doc_id, d.text) for d in docs], [(i.item_id, i.text) for i in items])


def test_blocks_are_not_all_read_at_once(spark):
    # Made-up texts of numbers, each large enough for a block of its own.
    docs = [(i, " ".join(map(str, range(i * 600_000, (i + 1) * 600_000)))) for i in range(4)]
    index, _ = ranked_search.ranked_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    files = [pq.ParquetFile(urlparse(path).path).metadata for path in index.inputFiles()]
    assert max(file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)) <= 2
