"""Settled ranks are within a thousandth of those that very many plain updates give."""

import random
from collections import Counter

import pytest
from models import article_links, read_lines

from vertexloom.plans import settled_ranks


def settle(links):
    """``links``: the link targets of each title, repeats included."""
    linked = Counter(target for targets in links.values() for target in targets if target in links)
    value = dict.fromkeys(links, 1.0)
    for _ in range(400):
        mail = dict.fromkeys(links, 0.0)
        for title, targets in links.items():
            for target in targets:
                if target in mail:
                    mail[target] += value[title] / len(targets)
        value = {title: 0.15 + 0.85 * mail[title] if linked[title] else 1.0 for title in links}
    return value


def test_loops_hubs_and_long_chains(spark):
    draw = random.Random(6)
    links = {i: [draw.choice([0, draw.randrange(80), 500]) for _ in range(draw.randrange(5))] for i in range(80)}
    # A vertex that keeps all it gets, pairs that do and whose values swing, and a chain.
    links |= {100: [100], 101: [102], 102: [101, 101], 103: [100, 101]} | {i: [300] for i in range(310, 330)} | {300: [301], 301: [300]} | {200 + i: [201 + i] for i in range(30)}
    edges = [(src, dst) for src, targets in links.items() for dst in targets]
    got = settled_ranks.settled_ranks(
        spark.createDataFrame([(i,) for i in links], "id long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert {r.id: r.value for r in got.collect()} == pytest.approx(settle(links), rel=1e-3)


def test_import_changes_ranks(spark, odd):
    lines, imported = read_lines(odd, "dump_lines"), read_lines(odd, "dump_imports")
    before, after = (settle({t: found for t, (found, _) in article_links(some).items()}) for some in (lines, lines + imported))
    rows = settled_ranks.import_rank_changes(spark, odd).collect()
    assert len(rows) == len(after)
    assert {r.title: r.after for r in rows} == pytest.approx(after, rel=1e-3)
    assert {r.title: r.before for r in rows if r.before is not None} == pytest.approx(before, rel=1e-3)


def test_steps_send_numbers_and_nothing_to_missing_titles(spark, monkeypatch):
    # Made up for the test.
    line = "1\t{}\t2010-01-01T00:00:00Z\t<doc><link><target>{}</target></link></doc>\t".format
    lines, imported = ([(line(*pair),) for pair in pairs] for pairs in ([("A", "B"), ("B", "gone")], [("C", "A")]))
    seen, settled = [], settled_ranks.settled_ranks
    monkeypatch.setattr(settled_ranks, "settled_ranks", lambda vertices, edges: seen.append(edges) or settled(vertices, edges))
    rows = settled_ranks.rank_changes(spark.createDataFrame(lines, "line string"), spark.createDataFrame(imported, "line string")).collect()
    assert {r.title: (r.before, r.after) for r in rows} == {"A": (1.0, 1.0), "B": (1.0, 1.0), "C": (None, 1.0)}
    assert seen[0].dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert seen[0].where("dst is null").count() == 2
