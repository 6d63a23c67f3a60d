"""Evaluation of the forecasts logged by deployed models. Rows are deduplicated before scoring."""

from pyspark.sql import DataFrame, SparkSession

from rigsight.operators import evaluation
from rigsight.operators.evaluation import (
    METRICS,
    rmse_expr,
    filter_finite_forecasts,
    score_forecasts,
)
from rigsight.operators.groups import summarize
from rigsight.operators.ordering import take_first_rows, number_rows, over, time_block
from rigsight.operators.reshape import explode_sensor_arrays
from rigsight.schema import (
    FOCUS_SENSOR,
    RIG_KEY,
    RIG_SENSOR_KEY,
    SENSOR_KEY,
    TRACE_POINTS,
)
from rigsight.sources.tables import read_table

_PANEL_MODEL = "gru"


def _load_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_forecasts(
        read_table(spark, data_dir, "forecast_log")
    ).distinct()


def _load_panel_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_forecasts").dropDuplicates(
        ["rig_id", "step_ts"]
    )


def _load_panel_forecasts_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_forecasts(
        explode_sensor_arrays(_load_panel_forecasts(spark, data_dir), ["y", "yhat"])
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE, RMSE and R squared for every rig, sensor and logged model."""
    return score_forecasts(
        _load_forecast_log(spark, data_dir), [*RIG_SENSOR_KEY, "model_name"]
    )


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the linear regression and random forest metrics into one row per rig and sensor."""
    return evaluation.pivot_model_scores(
        forecast_metrics(spark, data_dir), RIG_SENSOR_KEY, ["lr", "rf"], ["n", *METRICS]
    )


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged model per rig by the mean and spread of its scores across sensors."""
    return evaluation.summarize_scores(
        forecast_metrics(spark, data_dir), ["rig_id", "model_name"]
    )


def multi_output_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged multi-output forecasts separately for each sensor."""
    return score_forecasts(_load_panel_forecasts_by_sensor(spark, data_dir), SENSOR_KEY)


def combined_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fleet-wide scorecards of both logs, and rank the models of each sensor by RMSE."""
    single_output_scores = score_forecasts(
        _load_forecast_log(spark, data_dir), ["sensor_id", "model_name"]
    )
    multi_output_scores = multi_output_metrics(spark, data_dir).selectExpr(
        "*", f"'{_PANEL_MODEL}' AS model_name"
    )
    all_scores = single_output_scores.selectExpr(
        "'forecast_log' AS log_name", "*"
    ).unionByName(multi_output_scores.selectExpr("'panel_forecasts' AS log_name", "*"))
    return all_scores.selectExpr(
        "*",
        f"row_number() {over(SENSOR_KEY, 'rmse, model_name, log_name')} AS rmse_rank",
    )


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per rig whether the logged multi-output model beats the persistence baseline on identical targets."""
    value_columns = ["y", "yhat", "persistence"]
    forecasts = evaluation.with_persistence(
        _load_panel_forecasts(spark, data_dir), RIG_KEY, "step_ts"
    )
    valid_forecasts = filter_finite_forecasts(
        explode_sensor_arrays(forecasts, value_columns), value_columns
    )
    sensor_scores = summarize(
        valid_forecasts,
        RIG_SENSOR_KEY,
        n="count(*)",
        model=rmse_expr("yhat"),
        baseline=rmse_expr("persistence"),
    )
    return summarize(
        sensor_scores,
        RIG_KEY,
        n="sum(n)",
        n_sensors="int(count(*))",
        model_rmse="avg(model)",
        baseline_rmse="avg(baseline)",
        beats_baseline="avg(model) < avg(baseline)",
    )


def forecast_trace(
    spark: SparkSession, data_dir: str, *, sensor_id: str = FOCUS_SENSOR
) -> DataFrame:
    """Return one sensor's actual and predicted values, numbered in time order, for every rig and logged model.

    The multi-output model's traces are limited to their first 300 points.
    """
    single_output_forecasts, multi_output_forecasts = (
        forecasts.filter(forecasts["sensor_id"] == sensor_id)
        for forecasts in (
            _load_forecast_log(spark, data_dir),
            _load_panel_forecasts_by_sensor(spark, data_dir),
        )
    )
    trace_columns = ["step_ts", "y", "yhat"]
    single_output_traces = number_rows(
        single_output_forecasts,
        ["rig_id", "model_name"],
        "step_ts",
        time_block("step_ts"),
    ).selectExpr(
        "'forecast_log' AS log_name",
        "rig_id",
        "model_name",
        "step_no AS point_no",
        *trace_columns,
    )
    multi_output_traces = take_first_rows(
        multi_output_forecasts, RIG_KEY, "step_ts", TRACE_POINTS
    ).selectExpr(
        "'panel_forecasts' AS log_name",
        "rig_id",
        f"'{_PANEL_MODEL}' AS model_name",
        "row_no - 1L AS point_no",
        *trace_columns,
    )
    return single_output_traces.unionByName(multi_output_traces)


JOBS = (
    forecast_metrics,
    metrics_by_model,
    metrics_summary,
    multi_output_metrics,
    combined_scorecard,
    compare_to_baseline,
    forecast_trace,
)
