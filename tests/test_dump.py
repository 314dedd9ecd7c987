from collections import Counter

import pytest
from pyspark.sql import functions as F

import models
from vertexloom.plans import articles


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_dump_fields_and_rejected(spark, folder):
    lines = models.read_lines(folder, "dump_lines")
    fields = articles.dump_fields(spark, folder).collect()
    expected = Counter(
        (p[1], models.decode(p[3]), len(p)) for _, p in models.accepted(lines)
    )
    assert Counter((r.title, r.body, r.fields) for r in fields) == expected
    rejected = articles.dump_rejected_lines(spark, folder).collect()
    expected_rejected = Counter(
        (line, len(models.java_split(line))) for line in lines if len(models.java_split(line)) < 4
    )
    assert Counter((r.line, r.fields) for r in rejected) == expected_rejected


def test_dedup_and_duplicates(spark, folder):
    lines = models.read_lines(folder, "dump_lines")
    model = models.kept(lines)
    got = {r.title: (r.line, r.copies) for r in articles.article_dedup(spark, folder).collect()}
    assert got == {t: (line, c) for t, (line, _, c) in model.items()}
    dups = {r.title: (r.copies, r.versions) for r in articles.duplicate_titles(spark, folder).collect()}
    by_title: dict = {}
    for line, p in models.accepted(lines):
        by_title.setdefault(p[1], []).append(line)
    assert dups == {t: (len(v), len(set(v))) for t, v in by_title.items() if len(v) >= 2}


def test_article_links_and_derived(spark, folder):
    lines = models.read_lines(folder, "dump_lines")
    model = models.article_links(lines)
    got = {r.title: (list(r.links), r.malformed) for r in articles.article_links(spark, folder).collect()}
    assert got == model
    titles = set(model)
    degrees = {r.title: (r.out_degree, r.distinct_targets) for r in articles.article_out_degrees(spark, folder).collect()}
    assert degrees == {t: (len(links), len(set(links))) for t, (links, _) in model.items()}
    inl = {r.title: (r.in_links, r.sources) for r in articles.article_in_links(spark, folder).collect()}
    counts = Counter(d for links, _ in model.values() for d in links if d in titles)
    sources = {t: len({s for s, (links, _) in model.items() if t in links}) for t in titles}
    assert inl == {t: (counts.get(t, 0), sources[t]) for t in titles}
    missing = {r.target: (r.links, r.sources) for r in articles.missing_link_targets(spark, folder).collect()}
    red = Counter(d for links, _ in model.values() for d in links if d not in titles)
    red_sources = {d: len({s for s, (links, _) in model.items() if d in links}) for d in red}
    assert missing == {d: (n, red_sources[d]) for d, n in red.items()}
    linkless = {r.title: r.reason for r in articles.linkless_articles(spark, folder).collect()}
    kept = models.kept(lines)
    assert linkless == {
        t: ("null_body" if kept[t][1] is None else "malformed" if bad else "no_links")
        for t, (links, bad) in model.items()
        if not links
    }


def test_malformed_articles(spark, folder):
    lines = models.read_lines(folder, "dump_lines")
    expected = {
        (p[1], models.decode(p[3]))
        for _, p in models.accepted(lines)
        if models.decode(p[3]) is not None and models.links_of(models.decode(p[3]))[1]
    }
    got = {(r.title, r.body) for r in articles.malformed_articles(spark, folder).collect()}
    assert got == expected


def test_dump_counts(spark, folder):
    lines = models.read_lines(folder, "dump_lines")
    acc = list(models.accepted(lines))
    model = models.article_links(lines)
    row = articles.dump_counts(spark, folder).collect()[0]
    bodies = [models.decode(p[3]) for _, p in acc]
    assert row.asDict() == {
        "lines": len(lines),
        "accepted": len(acc),
        "rejected": len(lines) - len(acc),
        "titles": len({p[1] for _, p in acc}),
        "null_bodies": sum(b is None for b in bodies),
        "malformed": sum(b is not None and models.links_of(b)[1] for b in bodies),
        "links": sum(len(links) for links, _ in model.values()),
    }


def test_latest_revision(spark, folder):
    from datetime import datetime, timezone

    lines = models.read_lines(folder, "dump_lines")

    def key(line, parts):
        try:
            t = datetime.strptime(parts[2], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
        except ValueError:
            t = None
        return (t is None, -(t.timestamp()) if t else 0, line), t

    best: dict = {}
    for line, parts in models.accepted(lines):
        k, t = key(line, parts)
        if parts[1] not in best or k < best[parts[1]][0]:
            best[parts[1]] = (k, parts[0], t, line)
    got = {
        r.title: (r.page_id, r.modified, r.line)
        for r in articles.article_latest_revision(spark, folder).collect()
    }
    expected = {
        t: (pid, ts.replace(tzinfo=None) if ts else None, line) for t, (_, pid, ts, line) in best.items()
    }
    assert got == expected


def test_merge_latest_revisions_keeps_newer(spark):
    from datetime import datetime

    schema = "title string, page_id string, modified timestamp, line string"
    old = spark.createDataFrame([("T", "1", datetime(2011, 5, 1), "b"), ("U", "2", None, "u")], schema)
    late = spark.createDataFrame([("T", "3", datetime(2010, 1, 1), "a"), ("U", "4", datetime(2010, 1, 1), "v")], schema)
    merged = {r.title: r.page_id for r in articles.merge_latest_revisions(old, late).collect()}
    assert merged == {"T": "1", "U": "4"}


def test_strict_mode_fails_on_rejected_lines(spark, small):
    from vertexloom.sources.dump import RejectedLinesError

    with pytest.raises(RejectedLinesError):
        articles.dump_rejected_lines_of(articles.dump_lines(spark, small), strict=True)


def test_quarantine_is_written(spark, small, scratch):
    out = f"{scratch}/quarantine"
    got = articles.dump_rejected_lines_of(articles.dump_lines(spark, small), quarantine_dir=out)
    assert got.count() == articles.dump_rejected_lines(spark, small).count()
    assert spark.read.parquet(out).where(F.col("fields") >= 4).count() == 0


def test_upsert_keeps_newer_versions(spark, scratch):
    from datetime import datetime

    schema = "title string, page_id string, modified timestamp, line string"
    table = f"{scratch}/titles"
    first = spark.createDataFrame([("T", "1", datetime(2011, 5, 1), "b"), ("U", "2", datetime(2010, 1, 1), "u")], schema)
    articles.upsert_latest_revisions(table, first)
    late = spark.createDataFrame([("T", "3", datetime(2010, 1, 1), "a"), ("U", "4", datetime(2011, 1, 1), "v")], schema)
    merged = {r.title: r.page_id for r in articles.upsert_latest_revisions(table, late).collect()}
    assert merged == {"T": "1", "U": "4"}
    assert sorted(p for p in __import__("os").listdir(table) if p.startswith("v=")) == ["v=0", "v=1"]
