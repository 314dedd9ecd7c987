"""End-to-end jobs: article ranking and shortest distances, from raw text to reports.

Run from the command line with ``spark-submit``::

    spark-submit vertexloom/plans/jobs.py article-rank --input DUMP --threshold 0.001 \\
        --partitions 2000 --mode combined --output OUT [--strict]
    spark-submit vertexloom/plans/jobs.py distances --input GRAPH --partitions 2000 \\
        --output OUT [--strict]

Inputs are text files (one record per line) or a Parquet table with a
``line`` column.  Outputs are folders under ``--output``: the report as
``key<TAB>value`` text lines, plus the quarantined input lines and, for the
ranking job, the malformed articles.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.functions.text import format_report
from vertexloom.operators import superstep as ss
from vertexloom.operators.run_records import forget, is_whole, record_folder
from vertexloom.plans import articles, graph_files, pagerank
from vertexloom.session import work_dir

MODES = ("combined", "whole_inbox", "vote_to_halt")


@dataclass
class RankJobResult:
    report: DataFrame  # title, rank
    n_lines: int
    last_step: int
    quiet: bool


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A ``line`` column from text files, or from a Parquet table that has one."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).withColumnRenamed("value", "line")


def article_rank_job(
    lines: DataFrame,
    *,
    out_dir: str,
    threshold: float | None = None,
    mode: str = "combined",
    num_partitions: int | None = None,
    strict: bool = False,
) -> RankJobResult:
    """Rank a dump and report titles whose rank reaches ``threshold`` (default 1.5/N).

    N counts every input line, rejected and repeated ones included.  Writes
    ``report`` (``title<TAB>rank`` lines), ``quarantine`` (rejected lines)
    and ``malformed`` (titles of kept articles whose body is not well-formed).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    articles.dump_rejected_lines_of(lines, quarantine_dir=f"{out_dir}/quarantine", strict=strict)
    graph = articles.link_graph_of(lines)
    graph.articles.where("malformed").select("title").write.parquet(f"{out_dir}/malformed")
    result = articles.rank_articles(graph, mode=mode, num_partitions=num_partitions)
    cut = 1.5 / graph.n_lines if threshold is None else threshold
    report = result.vertices.where(F.col("rank") >= F.lit(cut)).select(
        F.col("id").alias("title"), "rank"
    )
    report.select(format_report(F.col("title"), F.col("rank")).alias("value")).write.text(
        f"{out_dir}/report"
    )
    return RankJobResult(report=report, n_lines=graph.n_lines, last_step=result.last_step, quiet=result.quiet)


def shortest_distance_job(
    lines: DataFrame,
    *,
    out_dir: str,
    num_partitions: int | None = None,
    strict: bool = False,
    max_steps: int | None = None,
) -> ss.RunResult:
    """Least distances of a graph file from its start lines, run until quiet.

    Writes ``quarantine`` (lines with an unparsable weight or start value)
    and ``report`` (``id<TAB>dist`` lines, ``inf`` when unreached).

    Every superstep is recorded.  If the driver is lost, start the job again with the same arguments: it
    goes on after the last whole superstep.
    """
    spark, quarantine, report = lines.sparkSession, f"{out_dir}/quarantine", f"{out_dir}/report"
    if not is_whole(spark, quarantine):
        graph_files.graph_rejected_lines_of(lines, quarantine_dir=quarantine, strict=strict)
    record = record_folder(lines, "distances", out=out_dir, partitions=num_partitions, max_steps=max_steps)
    result = graph_files.distances_of(lines, num_partitions=num_partitions, max_steps=max_steps, record=record)
    # What a lost driver left of a report has no whole files in it.
    found = graph_files.distance_report_lines(result).select(F.col("report").alias("value"))
    found.write.mode("error" if is_whole(spark, report) else "append").text(report)
    if record is not None:
        forget(spark, record)
    return result


# ---------------------------------------------------------------- registered queries


def _rank_report(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    out = work_dir(spark, f"article_rank_report_{mode}")
    return article_rank_job(articles.dump_lines(spark, folder), out_dir=out, mode=mode).report


def article_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking job on a dump, combined mode, threshold 1.5/N: ``title, rank``."""
    return _rank_report(spark, folder, "combined")


def article_rank_report_whole_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking job with whole inboxes summed at each vertex."""
    return _rank_report(spark, folder, "whole_inbox")


def article_rank_vote_to_halt_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking job in vote-to-halt mode, ending when the graph is quiet."""
    return _rank_report(spark, folder, "vote_to_halt")


def shortest_distance_job_report(spark: SparkSession, folder: str) -> DataFrame:
    """The distance job on a graph file: ``id, dist, report``."""
    out = work_dir(spark, "shortest_distance_report")
    result = shortest_distance_job(graph_files.graph_lines(spark, folder), out_dir=out)
    return graph_files.distance_report_lines(result)


def save_run(result: ss.RunResult, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Save a stopped run's vertex state and pending messages as Parquet tables."""
    spark = result.vertices.sparkSession
    result.vertices.write.parquet(f"{out_dir}/vertices")
    result.pending.select("dst", "value", ss.COPIES).write.parquet(f"{out_dir}/messages")
    return spark.read.parquet(f"{out_dir}/vertices"), spark.read.parquet(f"{out_dir}/messages")


def rank_run_resumed(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Stop the article ranking after superstep ``k``, save it, and resume from the saves.

    The final ranks equal those of an unbroken run.
    """
    if not 0 <= k <= 9:
        raise ValueError("k must be between 0 and 9")
    graph = articles.link_graph_of(articles.dump_lines(spark, folder))
    n = float(graph.n_lines)
    stopped = pagerank.pagerank(graph.vertices, graph.edges, n=n, last_step=k, validate=False, keep_edges=True)
    state, pending = save_run(stopped, work_dir(spark, "rank_run_resumed"))
    resumed = pagerank.pagerank(
        graph.vertices,
        graph.edges,
        n=n,
        state=state,
        messages=pending,
        first_step=k + 1,
        validate=False,
    )
    return resumed.vertices.select(F.col("id").alias("title"), "rank")


# ---------------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vertexloom.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    rank = sub.add_parser("article-rank", help="rank the articles of a dump")
    rank.add_argument("--input", required=True)
    rank.add_argument("--threshold", type=float, default=None)
    rank.add_argument("--partitions", type=int, default=None)
    rank.add_argument("--mode", choices=MODES, default="combined")
    rank.add_argument("--output", required=True)
    rank.add_argument("--strict", action="store_true")
    dist = sub.add_parser("distances", help="least distances of a weighted graph file")
    dist.add_argument("--input", required=True)
    dist.add_argument("--partitions", type=int, default=None)
    dist.add_argument("--max-steps", type=int, default=None)
    dist.add_argument("--output", required=True)
    dist.add_argument("--strict", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vertexloom-{args.job}").getOrCreate()
    lines = read_lines(spark, args.input)
    if args.job == "article-rank":
        result = article_rank_job(
            lines,
            out_dir=args.output,
            threshold=args.threshold,
            mode=args.mode,
            num_partitions=args.partitions,
            strict=args.strict,
        )
        print(f"ranked {result.n_lines} lines; last superstep {result.last_step}")
    else:
        result = shortest_distance_job(
            lines,
            out_dir=args.output,
            num_partitions=args.partitions,
            strict=args.strict,
            max_steps=args.max_steps,
        )
        print(f"distances quiet after superstep {result.last_step}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

