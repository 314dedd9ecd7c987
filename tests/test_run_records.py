"""Recorded runs start after the last whole step, and only from records of the same job and input."""

import pytest

from vertexloom.operators import superstep as ss
from vertexloom.operators.run_records import forget, last_recorded, record_folder
from vertexloom.plans import distances


class Stopped(Exception):
    """Made up for the test: what ends a run early."""


def test_run_goes_on_after_the_last_whole_step(spark, scratch):
    ids, links = spark.range(12), [(i, i + 1, 1) for i in range(11)]
    edges = spark.createDataFrame(links, "src long, dst long, weight long")
    starts = spark.createDataFrame([(0, 0)], "id long, start long")
    record, done = f"{scratch}/record", []
    state = ids.selectExpr("id", "cast(null as bigint) as dist", "false as changed", "false as active")

    def run(stop=None):
        def after(step, _):
            done.append(step)
            if step == stop:
                raise Stopped

        seeds = starts.selectExpr("id as dst", "start as value")
        return ss.run(state, edges, distances.distance_program(), messages=seeds, until_quiet=True, after_step=after, record=record)

    for stop in (2, 5):
        with pytest.raises(Stopped):
            run(stop)
    assert last_recorded(spark, record).step == 5
    result = run()
    assert result.first_step == 6 and done == list(range(12 + 1))[: len(done)]
    assert {r.id: r.dist for r in result.vertices.collect()} == {i: i for i in range(12)}
    again = run()
    assert again.first_step is None and again.vertices.count() == 12 and done[-1] == result.last_step
    forget(spark, record)
    assert last_recorded(spark, record) is None


def test_records_belong_to_a_job_its_arguments_and_its_files(spark, small):
    lines = spark.read.parquet(f"{small}/graph_lines.parquet")
    other = spark.read.parquet(f"{small}/dump_lines.parquet")
    folders = [record_folder(lines, "a", x=1), record_folder(lines, "a", x=2), record_folder(lines, "b", x=1), record_folder(other, "a", x=1)]
    assert len(set(folders)) == 4 and record_folder(lines, "a", x=1) == folders[0]
    assert record_folder(spark.range(3), "a") is None
