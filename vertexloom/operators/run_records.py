"""Records of iterated runs, so that a run whose driver was lost goes on where it stopped.

A recorded run stores its supersteps under a folder named by the job, its arguments and its input files.  The
state of a step counts once it is written whole; a later run with the same folder starts from the
last such step.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vertexloom.session import checkpoint_dir

STATE = "state_"
FINISHED, FORGOTTEN, WHOLE = "_FINISHED", "_FORGOTTEN", "_SUCCESS"


@dataclass(frozen=True)
class Recorded:
    """The last whole step that was found: its number, its folder and whether the run ended with it."""

    step: int
    path: str
    finished: bool


def _files(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    found, files = _files(spark, path)
    return [item.getPath().getName() for item in files.listStatus(found)] if files.exists(found) else []


def is_whole(spark: SparkSession, path: str) -> bool:
    """Whether a job wrote this folder to its end."""
    return WHOLE in _names(spark, path)


def record_folder(inputs: DataFrame, job: str, **arguments: object) -> str | None:
    """The folder for records of ``job`` with these arguments and the files that ``inputs`` reads.

    Another path, size or time of change of any file, or another argument, gives another folder.  Rows
    that come from no file give none, as nothing tells whether they are the same.
    """
    spark, told = inputs.sparkSession, []
    for name in sorted(inputs.inputFiles()):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI.create(name))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        told.append([name, status.getLen(), status.getModificationTime()])
    if not told:
        return None
    key = hashlib.sha256(json.dumps([job, arguments, told], sort_keys=True).encode()).hexdigest()
    # Each session has a checkpoint folder of its own in the one that is named for all.
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or os.path.dirname(checkpoint_dir(spark).rstrip("/"))
    return f"{shared.rstrip('/')}/vertexloom/run-records/{key}"


def last_recorded(spark: SparkSession, folder: str) -> Recorded | None:
    """The last step that any run recorded whole in ``folder``; None if there is none."""
    found = []
    for run in _names(spark, folder):
        names = _names(spark, f"{folder}/{run}")
        for name in names if FORGOTTEN not in names else []:
            step = name.removeprefix(STATE)
            if name.startswith(STATE) and step.isdigit() and is_whole(spark, f"{folder}/{run}/{name}"):
                found.append((int(step), FINISHED in names, f"{folder}/{run}/{name}"))
    if not found:
        return None
    step, finished, path = max(found)
    return Recorded(step, path, finished)


def mark(spark: SparkSession, run: str, name: str) -> None:
    path, files = _files(spark, f"{run}/{name}")
    files.create(path, True).close()


def forget(spark: SparkSession, folder: str) -> None:
    """Let no later run start from what is recorded in ``folder`` so far."""
    for run in _names(spark, folder):
        mark(spark, f"{folder}/{run}", FORGOTTEN)
