"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rigsight.operators.timeline import normalize_timeline, resample, with_reading_time
from rigsight.schema import RUN_FIELDS, STEP_MEANS
from rigsight.sources import filesystem
from rigsight.sources.run_files import (
    RunFolder,
    open_run_folder,
    unpack_log_lines,
    unpack_new_runs,
    unpack_text,
)
from rigsight.sources.tables import nullify_non_finite, read_table, table_path
from rigsight.workspace import Output, materialize, create_scratch_output


def _runs_path(data_dir: str) -> str:
    return f"{data_dir}/runs"


def has_readings_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the data directory contains a ``sensor_readings`` table."""
    return filesystem.exists(spark, table_path(data_dir, "sensor_readings"))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timestamped readings, with missing and non-finite values as null.

    Reads the ``sensor_readings`` table, falling back to the ``runs`` directory if the table doesn't exist.
    """
    if not has_readings_table(spark, data_dir) and has_run_files(spark, data_dir):
        return (
            open_run_folder(spark, _runs_path(data_dir))
            .readings()
            .selectExpr("*", "timestamp(NULL) AS received_at")
        )
    return prepare_readings(read_table(spark, data_dir, "sensor_readings"))


def prepare_readings(raw_readings: DataFrame) -> DataFrame:
    """Add timestamps to a batch or stream of raw readings, and replace NaN and infinite values with null."""
    return with_reading_time(nullify_non_finite(raw_readings, RUN_FIELDS))


def load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings resampled to 5-minute means per rig, with one column per sensor."""
    return resample(load_readings(spark, data_dir)).drop("n_readings")


def load_panel(
    spark: SparkSession, data_dir: str, mean_columns: Sequence[str] = STEP_MEANS
) -> DataFrame:
    """Load the steps, numbered per rig on the normalized (gap-free) timeline, in one scan of the readings."""
    return normalize_timeline(
        load_steps(spark, data_dir).select("rig_id", "t5", *mean_columns)
    )


def load_materialized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the panel, for jobs that read it several times."""
    return materialize(load_panel(spark, data_dir))


def has_run_files(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the data directory contains a ``runs`` directory."""
    return filesystem.exists(spark, _runs_path(data_dir))


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered lines of the run files to ingest from ``runs``, falling back to the ``log_lines`` table."""
    if has_run_files(spark, data_dir):
        return open_run_folder(spark, _runs_path(data_dir)).numbered_lines()
    return read_table(spark, data_dir, "log_lines")


def load_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log lines as plain text, for queries that don't need each line's source file."""
    if has_run_files(spark, data_dir):
        return open_run_folder(spark, _runs_path(data_dir)).lines()
    return unpack_text(
        read_table(spark, data_dir, "log_lines"), create_scratch_output(spark)
    )


def load_run_folder(
    data_dir: str, output: Output, keep_unpacked: bool = False
) -> RunFolder:
    """Open the ``runs`` directory for ingestion, or unpack ``log_lines`` into run files if there is none.

    With ``keep_unpacked``, previously unpacked files are left unchanged, so that a resumed stream recognizes them.
    """
    spark = output.spark
    if has_run_files(spark, data_dir):
        return open_run_folder(spark, _runs_path(data_dir))
    unpack = unpack_new_runs if keep_unpacked else unpack_log_lines
    return unpack(read_table(spark, data_dir, "log_lines"), output)
