"""Shared pieces of the streaming jobs.

Every streaming job here writes through ``foreachBatch`` into folders named
by the micro-batch id.  A batch replayed after a restart (Spark re-runs the
last uncommitted batch with the same id and the same input) overwrites its
own folder, so each input row lands exactly once; the query's checkpoint
folder records which batches are committed.  Logs (quarantines) keep a folder for
each batch; keyed tables merge theirs, see :class:`MergedTable`.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch"


def stream_table(
    spark: SparkSession, folder: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a table (new files arrive over time).

    The table is every ``<folder>/<name>*.parquet``, each a file or a folder of part files.
    """
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet")


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batches written under ``out_dir`` (with a ``batch`` column); no rows if none was."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.parquet(out_dir)
    return spark.createDataFrame([], f"{schema}, {BATCH} int")


def _folder(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    found, files = _folder(spark, path)
    files.delete(found, True)


class MergedTable:
    """A keyed table that a stream keeps current, stored as a few runs of merged batches.

    ``merge`` turns rows with repeated keys into one row for each key; it must not matter how often and in
    which order it is applied.  Batch ``n`` merges its rows with the last runs, as adding one to
    ``n`` carries binary digits: with n batches there are at most log2(n) + 1 runs to read, and a row
    is written again as many times at most.  What a batch writes depends on its id and on
    earlier runs only, which stay until the next batch has begun; so a replay changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge
        self.written: set[int] = set()

    @staticmethod
    def runs(batches: int) -> list[int]:
        """The last batch of each run once so many batches are merged, newest first."""
        found = []
        while batches:
            found.append(batches - 1)
            batches &= batches - 1
        return found

    def _run(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH}={batch_id}"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of one batch into the table."""
        for old in self.written - set(self.runs(batch_id)) - {batch_id}:
            remove_folder(self.spark, self._run(old))
            self.written.discard(old)
        for old in set(self.runs(batch_id)) - set(self.runs(batch_id + 1)):
            rows = rows.unionByName(self.spark.read.parquet(self._run(old)))
        self.merge(rows).write.mode("overwrite").parquet(self._run(batch_id))
        self.written.add(batch_id)

    def last_batch(self) -> int:
        """The last batch that was written whole; -1 before the first."""
        path, files = _folder(self.spark, self.folder)
        whole = [-1]
        for found in files.listStatus(path) if files.exists(path) else []:
            if files.exists(_folder(self.spark, f"{found.getPath().toString()}/_SUCCESS")[0]):
                whole.append(int(found.getPath().getName().removeprefix(f"{BATCH}=")))
        return max(whole)

    def read(self) -> DataFrame:
        """The table after the last batch that was written whole."""
        runs = self.runs(self.last_batch() + 1)
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.parquet(*map(self._run, runs)))


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    *,
    name: str | None = None,
) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
