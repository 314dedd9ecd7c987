"""Secret scanning of very long strings, and entropy spans against a plain count."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from vertexloom.llm import secret_scan


def random_span(candidate):
    """First and last character of the windows of a candidate that count as random."""
    least = next(bits for pattern, bits in secret_scan.CLASSES if re.match(pattern, candidate))
    high = []
    for at in range(len(candidate) - 23):
        counts = Counter(candidate[at : at + 24])
        if -sum(n / 24 * math.log2(n / 24) for n in counts.values()) >= least - 1e-9:
            high.append(at)
    return (high[0], high[-1] + 24) if high else None


def test_entropy_spans_equal_a_plain_count(spark):
    rng = random.Random(2)
    # Made-up strings of all character classes, some with repeated characters.
    alphabets = [string.digits, "0123456789abcdef", string.ascii_letters, string.ascii_letters + string.digits + "+", "aabbbcd12"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(20, 70))) for _ in range(150)]
    texts += ["".join(rng.choice(a) for _ in range(40)) + "a" * 30 for a in alphabets for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("doc_id", "text", secret_scan.random_strings(docs["text"]).alias("spans")).collect():
        expected = random_span(row.text) if len(row.text) >= 24 else None
        assert [(s.start, s.end) for s in row.spans] == ([expected] if expected else [])


def test_very_long_strings_do_not_stop_the_scan(spark):
    texts = ["ab/" * 100_000, "your_" + "-" * 60_000, "EXAMPLE/" * 40_000, "z" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == texts
    digests = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(2000))
    found = secret_scan.redact_secrets(spark.createDataFrame([(digests,)], "text string")).first()
    assert found.text == " ".join(["[secret]"] * 2000)


def test_registered_function(spark, small):
    assigned = re.compile(secret_scan.ASSIGNED.removeprefix("(?i)"), re.I | re.A)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = secret_scan.document_secrets(spark, small).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        text = texts[row.doc_id]
        spans = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        kinds = Counter(kind for _, kind, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds[0], kinds[1], kinds[2])
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "password=hunter22"), (1, "password=hunter22"), (2, None)], "doc_id long, text string")
    assert sorted(len(r.secrets) for r in secret_scan.scan_secrets(docs).collect()) == [0, 1, 1]
    assert secret_scan.redact_secrets(docs.limit(0)).count() == 0
