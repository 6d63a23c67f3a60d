"""Storage for intermediate results and job output tables.

All data is written to the shared storage configured by ``spark.checkpoint.dir``, so results
survive executor loss.
"""

import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.util import inheritable_thread_target

from rigsight.sources import filesystem

# Matches what an incomplete write can leave behind: hidden entries, part files and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"[._]|part-|\w+=")

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps each materialized DataFrame to its table path, or to None for a checkpoint.
_materialized_frames: weakref.WeakKeyDictionary[DataFrame, str | None] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="rigsight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/rigsight/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, unless it is already materialized."""
    if df not in _materialized_frames:
        get_shared_folder(df.sparkSession)
        df = df.checkpoint()
        _materialized_frames[df] = None
    return df


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-heavy stage.

    AQE sizes partitions by bytes, which gives CPU-bound stages with small inputs too little parallelism.
    """
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = n_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(n_partitions), spark.sparkContext.defaultParallelism)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return partition discovery settings that list many small folders with one task per core, not per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config defaults, without overriding keys already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def temporary_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit, so executors don't keep a copy on disk."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def in_background(spark: SparkSession, work: Callable[[], object]) -> Iterator[Future]:
    """Run ``work`` in a background thread and wait for it on exit. Cancel its Spark jobs if the block raises."""
    sc = spark.sparkContext
    job_tag = f"rigsight-{uuid.uuid4().hex}"

    def run_with_job_tag() -> object:
        sc.addJobTag(job_tag)
        return work()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_with_job_tag))
        try:
            yield future
            future.result()
        finally:
            # Retry because cancellation only affects running jobs, and the thread may be between jobs.
            while not future.done():
                sc.cancelJobsWithTag(job_tag)
                wait([future], timeout=0.1)


class Output:
    """Output folder for a job's tables. Defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else _make_unique_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites the named table. Raise if its folder was not written by Spark."""
        path = self.path(name)
        if not filesystem.is_write_complete(self.spark, path):
            if not all(
                map(
                    _SPARK_OUTPUT_PATTERN.match,
                    filesystem.list_child_names(self.spark, path),
                )
            ):
                raise FileExistsError(
                    f"{path} holds files that are not an earlier version of this table."
                )
        return df.write.mode("overwrite").options(
            path=path, partitionOverwriteMode="static"
        )

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write or overwrite a Parquet table, and return a DataFrame that reads it back."""
        path = self.path(name)
        # Concurrent writers avoid sorting by the partition columns when there are only a few partitions.
        with session_defaults(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": "4"} if partition_by else {},
        ):
            self.writer(name, df).partitionBy(*partition_by).save(
                format="parquet", **options
            )
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        if partition_by:
            stored_df = stored_df.select(*df.columns)
        _materialized_frames[stored_df] = path
        return stored_df

    def holds(self, name: str, df: DataFrame) -> bool:
        """Check whether ``df`` was returned by :meth:`save` for the named table."""
        return _materialized_frames.get(df) == self.path(name)


def create_scratch_output(spark: SparkSession) -> Output:
    """Return a new output folder on shared storage for the current job's intermediate tables."""
    return Output(spark, _make_unique_path(spark, "scratch"))


class Scratch:
    """A new folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._output = create_scratch_output(spark)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame as a compressed table and clean up its shuffle files."""
        with session_defaults(self._output.spark, _SHUFFLE_CLEANUP_SETTINGS):
            return self._output.save(
                uuid.uuid4().hex, df, partition_by, compression="zstd"
            )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = filesystem.resolve_hadoop_path(
            self._output.spark, self._output.folder
        )
        fs.delete(path, True)


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a table that is not cleaned up. Unlike a checkpoint, it supports column pruning."""
    return Scratch(df.sparkSession).store(df, partition_by)


def copy_to_new_session(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and read it in a new session with the same config.

    Concurrent work needs its own session, because :func:`session_defaults` changes session-wide config.
    """
    spark = df.sparkSession
    new_session = df.sparkSession.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    path = _materialized_frames[store(df)]
    stored_df = new_session.read.schema(df.schema).parquet(path)
    _materialized_frames[stored_df] = path
    return stored_df
