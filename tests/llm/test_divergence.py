"""Distances between sources against plain counting, on small made-up texts and a small corpus."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vertexloom.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(rows, least):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            p = own[s]
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.mark.parametrize("least", [1, 3, 1000])
def test_divergence_equals_plain_counting(spark, monkeypatch, least):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", 100)
    rng = random.Random(5)
    names = [chr(97 + i // 20) + chr(97 + i % 20) for i in range(300)] + ["É", "straße", "中"]
    rows = []
    for i in range(400):
        source = rng.choice(["a", "a", "a", "b", "c", "", None, "é"])
        text = " ".join(names[min(int(rng.expovariate(0.02)), len(names) - 1)] for _ in range(rng.randrange(60)))
        rows.append((text.title() if i % 5 == 0 else text, rng.choice(["en", "en", "fr", None]), source))
    rows += [(None, "en", "null text"), ("", "xx", "alone"), ("1 2 ,", "xx", "other"), ("the " * 9000, "en", "b"), rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as n")
    assert sorted(map(tuple, divergence.source_divergence(docs.repartition(3), least).collect())) == counted(rows, least)


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(none).count() == 0


def test_registered_function(spark, small):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    found = divergence.document_source_divergence(spark, small)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, found.collect())) == counted(rows, 10)
