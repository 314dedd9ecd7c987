"""The end-to-end jobs through their command line."""

import pytest

import models
from vertexloom.plans import jobs
from vertexloom.sources.dump import RejectedLinesError


def test_article_rank_command(spark, small, scratch):
    out = f"{scratch}/rank"
    assert jobs.main(["article-rank", "--input", f"{small}/dump_lines.parquet", "--output", out, "--threshold", "0"]) == 0
    lines = models.read_lines(small, "dump_lines")
    report = [r.value.split("\t") for r in spark.read.text(f"{out}/report").collect()]
    assert {title for title, _ in report} == set(models.kept(lines))
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(
        len(models.java_split(x)) < 4 for x in lines
    )


def test_article_rank_command_strict(spark, small, scratch):
    with pytest.raises(RejectedLinesError):
        jobs.main(["article-rank", "--input", f"{small}/dump_lines.parquet", "--output", f"{scratch}/s", "--strict"])


def test_distance_command(spark, small, scratch):
    out = f"{scratch}/dist"
    assert jobs.main(["distances", "--input", f"{small}/graph_lines.parquet", "--output", out]) == 0
    vertices, edges, starts, _, rejected, _ = models.graph_model(models.read_lines(small, "graph_lines"))
    expected = models.least_distances(vertices, edges, starts)
    report = dict(r.value.split("\t") for r in spark.read.text(f"{out}/report").collect())
    assert report == {v: "inf" if d is None else str(d) for v, d in expected.items()}
    assert spark.read.parquet(f"{out}/quarantine").count() == len(rejected)
