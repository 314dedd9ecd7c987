"""Small inputs built by the tests themselves, with known answers."""

import math

from vertexloom.plans import articles, graph_files
from vertexloom.sources import graph_file as gf


def doc(*targets):
    return "<r>" + "".join(f"<link><target>{t}</target></link>" for t in targets) + "</r>"


# A made-up article dump: eight lines, seven titles.
DUMP = [
    f"1\tA\t2010-01-01T00:00:00Z\t{doc('B', 'B', 'C')}\ttext",
    f"2\tB\t2010-01-01T00:00:00Z\t{doc('C', 'Missing')}\ttext",
    f"3\tC\t2010-01-01T00:00:00Z\t{doc('A', 'C')}\ttext",
    f"4\tD\t2010-01-01T00:00:00Z\t{doc('A')}\ttext",
    f"9\tD\t2011-01-01T00:00:00Z\t{doc('A')}\ttext",
    "5\tE\t2010-01-01T00:00:00Z\t\\N\ttext",
    "6\tF\t2010-01-01T00:00:00Z\t<r><link><target>A</target></link>\ttext",
    f"7\tG\t2010-01-01T00:00:00Z\t{doc('E')}\ttext",
]

FIXED = {
    "A": 0.231114335577, "B": 0.148787952453, "C": 0.252604053906,
    "D": 0.125, "E": 0.125, "F": 0.125, "G": 0.125,
}
HALTED = {
    "A": 0.052101125771, "B": 0.044212543248, "C": 0.084189962681,
    "D": 0.125, "E": 0.125, "F": 0.125, "G": 0.125,
}


def lines(spark):
    return spark.createDataFrame([(x,) for x in DUMP], "line string")


def test_fixed_ranks_and_history(spark):
    graph = articles.link_graph_of(lines(spark))
    assert graph.n_lines == 8
    result = articles.rank_articles(graph, collect_history=True)
    got = {r.id: r.rank for r in result.vertices.collect()}
    assert all(math.isclose(got[t], v, abs_tol=1e-12) for t, v in FIXED.items())
    assert math.isclose(sum(got.values()), 1.132506, abs_tol=1e-6)
    hist = {r.step: (r.messages_sent, r.active) for r in result.history.collect()}
    assert all(hist[s] == (9, 7) for s in range(10))
    assert hist[10] == (5, 2)


def test_whole_inbox_and_vote_to_halt(spark):
    graph = articles.link_graph_of(lines(spark))
    inbox = {r.id: r.rank for r in articles.rank_articles(graph, mode="whole_inbox").vertices.collect()}
    assert all(math.isclose(inbox[t], v, abs_tol=1e-12) for t, v in FIXED.items())
    halted = articles.rank_articles(graph, mode="vote_to_halt")
    got = {r.id: r.rank for r in halted.vertices.collect()}
    assert all(math.isclose(got[t], v, abs_tol=1e-12) for t, v in HALTED.items())
    assert halted.quiet and halted.last_step == 30


def test_link_table_and_malformed(spark):
    graph = articles.link_graph_of(lines(spark))
    rows = {r.title: (list(r.links), r.malformed, r.null_body) for r in graph.articles.collect()}
    assert rows["A"] == (["B", "B", "C"], False, False)
    assert rows["E"] == ([], False, True)
    assert rows["F"] == ([], True, False)
    assert set(rows) == set("ABCDEFG")


def test_graph_file_only_declares_line_starts(spark):
    file = spark.createDataFrame([("a\tb\t1",), ("a\t0",)], "line string")
    result = graph_files.distances_of(file)
    assert {r.id: r.dist for r in result.vertices.collect()} == {"a": 0}


def test_graph_file_kinds_on_made_up_lines(spark):
    rows = ["", "  \t ", "\t# comment", "a\tb\t12", "a\tb\t12.5", "c\t+3", "d", "e\tf\tg\th", "x\ty\t"]
    file = spark.createDataFrame([(x,) for x in rows], "line string")
    kinds = {r.line: r.kind for r in gf.classify_lines(file).collect()}
    assert kinds == {
        "": "blank", "  \t ": "blank", "\t# comment": "comment", "a\tb\t12": "edge",
        "a\tb\t12.5": "rejected", "c\t+3": "start", "d": "vertex", "e\tf\tg\th": "wide", "x\ty\t": "rejected",
    }
    assert {r.id: r.start for r in gf.graph_file(file).starts.collect()} == {"c": 3}


def test_report_lines_are_written(spark, scratch):
    from vertexloom.plans import jobs

    out = f"{scratch}/job"
    result = jobs.article_rank_job(lines(spark), out_dir=out, threshold=0.2)
    assert {r.title for r in result.report.collect()} == {"A", "C"}
    text = sorted(r.value for r in spark.read.text(f"{out}/report").collect())
    assert [t.split("\t")[0] for t in text] == ["A", "C"]
    assert spark.read.parquet(f"{out}/malformed").select("title").collect()[0].title == "F"
    assert spark.read.parquet(f"{out}/quarantine").count() == 0
