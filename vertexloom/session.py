"""Session helpers: table loading, partition sizing and shared work folders.

Iterative jobs cut their lineage with reliable checkpoints, and streaming jobs
keep their progress in checkpoint folders.  Both must live in storage every
executor can reach, so the library reads the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting (a
laptop or a unit test) gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode.

    A cluster session must name ``spark.checkpoint.dir`` (or call
    ``setCheckpointDir``); a machine-local folder would not survive the loss
    of the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs need a "
            "shared folder (for example on HDFS or object storage) to checkpoint into"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vertexloom-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/vertexloom/{purpose}/{uuid.uuid4().hex}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count for shuffles the library controls: the session's shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Inputs read by at most this many tasks are spread over the cluster.
SPREAD_MAX_PARTITIONS = 4


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that only a few tasks would read over all cores.

    An input stored as one file with one row group is read by one task; row
    work on it (field splitting, XML parsing) would then run on one core.  A
    round-robin repartition of such a small input is cheap.  Inputs with more
    than a few partitions are returned unchanged, so no shuffle is added at
    scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts <= SPREAD_MAX_PARTITIONS and parts < cores:
        return df.repartition(cores)
    return df


# Writers and readers hold a whole row group in memory, and check its size only every hundred rows by
# default.  Tables with rows of several megabytes are written with these options.
LARGE_ROWS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stash(df: DataFrame, purpose: str, **options: int) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where several later stages read one expensive intermediate result
    (parsed text, extracted links): it is computed once, survives the loss
    of executors, and cuts the plan.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(ids: DataFrame) -> DataFrame:
    """A number for each of the distinct ids, in the order of the ids: ``id, number``.

    Where ids are long strings that many rows repeat, their numbers take far less to shuffle.
    """
    return stash(ids.select("id").orderBy("id").withColumn("number", F.monotonically_increasing_id()), "numbered-ids")


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Plan shuffles with ``count`` partitions inside the block, then restore the setting.

    Iterative runs store their state bucketed into ``count`` buckets; the
    message aggregate of each step must shuffle into the same number of
    partitions, or the planner would re-shuffle the stored state to match.
    """
    with _setting(spark, "spark.sql.shuffle.partitions", count):
        yield


@contextmanager
def batch_bytes(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand rows to Python in batches of about ``most`` bytes, one row at least, in jobs run inside the block."""
    with _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", most):
        yield


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)
