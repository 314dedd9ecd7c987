"""Related articles equal a plain comparison of all pairs, hubs included."""

import random
from collections import defaultdict

import pytest

from vertexloom.plans import articles, related


def plain(links, k):
    linkers = defaultdict(set)
    for src, dst in links:
        linkers[dst].add(src)
    found = []
    for one, own in linkers.items():
        scores = []
        for other, its in linkers.items():
            if other != one and own & its:
                both = len(own & its)
                scores.append((-both / len(own | its), other, both))
        found += [(one, i, other, both, -score) for i, (score, other, both) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k, most_links", [(3, 4), (10, 15), (2, 1), (4, 1000)])
def test_related_equals_plain_comparison(spark, k, most_links):
    draw = random.Random(k)
    links = {(f"p{draw.randrange(40)}", f"t{int(draw.expovariate(0.05))}") for _ in range(250)}
    links |= {("hub", f"t{i}") for i in range(90)} | {("hub 2", f"t{i}") for i in range(30, 120)} | {("t1", "t1")}
    frame = spark.createDataFrame(sorted(links), "src string, dst string")
    assert sorted(map(tuple, related.most_related(frame, k, most_links).collect())) == plain(links, k)


def test_related_articles_of_a_dump(spark, small):
    found = related.related_articles(spark, small)
    assert found.dtypes == [("title", "string"), ("position", "int"), ("related", "string"), ("both", "bigint"), ("score", "double")]
    rows = articles.article_links(spark, small).collect()
    titles = {r.title for r in rows}
    assert sorted(map(tuple, found.collect())) == plain({(r.title, t) for r in rows for t in r.links if t in titles}, 10)


def test_pairs_hold_numbers_in_the_order_of_titles(spark, small, monkeypatch):
    seen, most_related = [], related.most_related
    monkeypatch.setattr(related, "most_related", lambda links, k: seen.extend(links.dtypes) or most_related(links, k))
    related.related_articles(spark, small)
    assert seen == [("src", "bigint"), ("dst", "bigint")]
    titles = [f"title {i * 7919 % 1000}" for i in range(1000)] + ["", "Été", "z"]
    numbers = related.numbered(spark.createDataFrame([(t,) for t in titles], "id string").repartition(5)).collect()
    assert [r.id for r in sorted(numbers, key=lambda r: r.number)] == sorted(titles)
    assert len({r.number for r in numbers}) == len(titles)
