"""Streaming jobs that incrementally update a live table from an input table in micro-batches.

When rerun with the same ``output_dir``, a job resumes and reads only unprocessed files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rigsight.models.per_sensor import LEARNERS
from rigsight.operators.datasets import (
    build_supervised_from_panel,
    filter_complete_rows,
)
from rigsight.plans.ingestion import open_series_store
from rigsight.plans.inputs import (
    has_readings_table,
    has_run_files,
    load_run_folder,
    prepare_readings,
    load_materialized_panel,
)
from rigsight.schema import SENSOR_COLUMNS
from rigsight.sources import filesystem
from rigsight.sources.run_files import RunFolder
from rigsight.sources.tables import nullify_non_finite
from rigsight.streaming.forecasts import LiveForecasts
from rigsight.streaming.monitors import (
    LiveConditionShare,
    LiveForecastErrors,
    LiveHighHeaterCo,
    LiveSensorStats,
)
from rigsight.streaming.replay import files_per_batch, replay_table
from rigsight.streaming.steps import LiveAlerts, LiveFeatures, LiveReadings, LiveSteps
from rigsight.workspace import Output, materialize


def _get_job_output(spark: SparkSession, output_dir: str | None, job: str) -> Output:
    return Output(spark, Output(spark, output_dir).path(job))


def _get_batch_size(run_folder: RunFolder) -> int:
    return files_per_batch(len(run_folder.lines().inputFiles()))


def _stream_run_readings(data_dir: str, output: Output) -> DataFrame:
    run_folder = load_run_folder(data_dir, output, keep_unpacked=True)
    return run_folder.arriving_readings(_get_batch_size(run_folder))


def _readings(data_dir: str, output: Output, measures: Sequence[str] = ()) -> DataFrame:
    """Stream the same input as the batch jobs: timestamped readings, or only ``rig_id`` and the given measures."""
    if not has_readings_table(output.spark, data_dir) and has_run_files(
        output.spark, data_dir
    ):
        stream = _stream_run_readings(data_dir, output)
        return stream.select("rig_id", *measures) if measures else stream
    if measures:
        return nullify_non_finite(
            replay_table(data_dir, "sensor_readings", output, ["rig_id", *measures]),
            measures,
        )
    return prepare_readings(replay_table(data_dir, "sensor_readings", output))


def stream_ingest_run_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest run files as they land in a directory, appending typed, timestamped readings exactly once."""
    output = _get_job_output(spark, output_dir, "stream_ingest_run_files")
    return LiveReadings(spark, output.folder).catch_up(
        _stream_run_readings(data_dir, output)
    )


def stream_live_forecasting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every new step with saved linear models as run files land, and record actuals once available.

    The first run fits the models on the already ingested readings. Resumed runs reuse them.
    """
    output = _get_job_output(spark, output_dir, "stream_live_forecasting")
    learner = LEARNERS["lr"]
    series_store = open_series_store(data_dir, output)
    if not filesystem.is_write_complete(spark, output.path("linear_models")):
        # Streaming starts after the models are saved, so the store only holds steps from already ingested readings.
        if has_readings_table(spark, data_dir):
            panel = materialize(series_store.panel().drop("n_readings", "merge_state"))
        else:
            panel = load_materialized_panel(spark, data_dir)
        learner.fit(
            filter_complete_rows(build_supervised_from_panel(panel), "train")
        ).save(output, "linear_models")
    table = LiveForecasts(
        spark, output.folder, series_store, learner.load(output, "linear_models")
    )
    return table.catch_up(_stream_run_readings(data_dir, output))


def stream_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the 5-minute means of every rig as readings arrive, with no cutoff for late data."""
    output = _get_job_output(spark, output_dir, "stream_resample")
    return LiveSteps(spark, output.folder).catch_up(_readings(data_dir, output))


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for the steps that fail the audit's range checks or are null for all sensors."""
    output = _get_job_output(spark, output_dir, "stream_quality_alerts")
    return LiveAlerts(spark, output.folder).catch_up(_readings(data_dir, output))


def stream_latest_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each sensor's latest forecasting features for scoring as readings arrive."""
    output = _get_job_output(spark, output_dir, "stream_latest_features")
    return LiveFeatures(spark, output.folder).catch_up(_readings(data_dir, output))


def stream_sensor_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running mean and variance of resistance per rig and sensor."""
    output = _get_job_output(spark, output_dir, "stream_sensor_stats")
    return LiveSensorStats(spark, output.folder).catch_up(
        _readings(data_dir, output, SENSOR_COLUMNS)
    )


def stream_high_heater_co(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the CO total at high heater voltage, adjusting the threshold for each new maximum voltage."""
    output = _get_job_output(spark, output_dir, "stream_high_heater_co")
    return LiveHighHeaterCo(spark, output.folder).catch_up(
        _readings(data_dir, output, ["heater_v", "co_ppm"])
    )


def stream_condition_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each rig's percentage of samples with high CO and low humidity from streaming log lines."""
    output = _get_job_output(spark, output_dir, "stream_condition_share")
    if has_run_files(spark, data_dir):
        run_folder = load_run_folder(data_dir, output)
        lines = run_folder.arriving_lines(_get_batch_size(run_folder))
    else:
        lines = replay_table(data_dir, "log_lines", output, ["rig_id", "line_text"])
    return LiveConditionShare(spark, output.folder).catch_up(lines)


def stream_forecast_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running error metrics for deployed models from the deduplicated forecast log stream."""
    output = _get_job_output(spark, output_dir, "stream_forecast_metrics")
    return LiveForecastErrors(spark, output.folder).catch_up(
        replay_table(data_dir, "forecast_log", output)
    )


JOBS = (
    stream_ingest_run_files,
    stream_live_forecasting,
    stream_resample,
    stream_quality_alerts,
    stream_latest_features,
    stream_sensor_stats,
    stream_high_heater_co,
    stream_condition_share,
    stream_forecast_metrics,
)
