"""Data quality audits and the optional cleaning stage for the 5-minute series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rigsight.functions.rowwise import array_of, count_non_null
from rigsight.functions.sensors import sensor_number
from rigsight.operators import quality
from rigsight.operators.gaps import build_time_grid
from rigsight.operators.reshape import select_sensors, sensor_columns, to_long, to_wide
from rigsight.plans.inputs import load_steps, load_materialized_panel
from rigsight.schema import RIG_KEY, SENSOR_IDS, SERIES_COLUMNS, SERIES_MEANS
from rigsight.workspace import Output, materialize


def compute_fleet_bounds(steps: DataFrame, rank_error: float = 0.0) -> DataFrame:
    """Compute the 1% and 99% quantiles of the six mean columns over the valid rows of all rigs and sensors."""
    return quality.compute_clipping_bounds(
        quality.melt_valid_means(steps), rank_error=rank_error
    )


def clean_steps(steps: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Unpivot materialized wide steps, drop invalid rows and winsorize to ``bounds`` (default: fleet-wide bounds)."""
    return quality.winsorize(
        quality.filter_valid(to_long(steps)),
        compute_fleet_bounds(steps) if bounds is None else bounds,
    )


def clean_and_number_steps(steps: DataFrame) -> DataFrame:
    """Clean materialized wide steps and number them per rig and sensor. Only wide rows are shuffled and sorted."""
    sensor_ids = array_of(repr(name.upper()) for name in sensor_columns(steps))
    cleaned = clean_steps(quality.count_valid_steps(steps), compute_fleet_bounds(steps))
    return cleaned.selectExpr(
        "*", f"int(array_position({sensor_ids}, sensor_id)) - 1 AS channel"
    ).selectExpr(
        "* EXCEPT (channel, valid_so_far, valid_in_all)",
        "valid_so_far[channel] - 1 AS step_no",
        "valid_in_all[channel] AS n_steps",
    )


def save_cleaned(panel: DataFrame, output: Output) -> DataFrame:
    """Write the clipping bounds and the cleaned series for a materialized panel."""
    bounds = output.save("winsor_bounds", compute_fleet_bounds(panel))
    return output.save(
        "clean_and_winsorize", clean_steps(panel, bounds).selectExpr(*SERIES_COLUMNS)
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the 5-minute series for missing means and physically impossible values."""
    return quality.audit(to_long(load_steps(spark, data_dir)))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 5-minute rows with physically impossible values, and the rules that each one violates."""
    return quality.find_violations(to_long(load_steps(spark, data_dir))).select(
        "rig_id",
        "sensor_id",
        "t5",
        "co_mean",
        "rh_mean",
        "heater_v_mean",
        "res_mean",
        "broken_rules",
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per rig how many rows the validity filter drops, why, and how many of them the audit misses."""
    return quality.count_dropped_rows(to_long(load_steps(spark, data_dir)))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness and freshness per rig and sensor, to detect dead channels."""
    return quality.compute_coverage(load_steps(spark, data_dir)).selectExpr(
        "rig_id",
        "sensor_id",
        f"{sensor_number('sensor_id')} AS sensor_no",
        "* EXCEPT (rig_id, sensor_id)",
    )


def clean_and_winsorize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid 5-minute rows and clip the six means to their exact 1% and 99% quantiles.

    The bounds are written as ``winsor_bounds``.
    """
    return save_cleaned(
        load_materialized_panel(spark, data_dir), Output(spark, output_dir)
    )


def cleaned_series_to_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sensor_ids: Sequence[str] = SENSOR_IDS,
) -> DataFrame:
    """Save the cleaned series and pivot it into a panel on a regular time grid, preserving gaps left by cleaning.

    A step whose rows were all dropped has ``n_sensors`` 0 and only null values. Nothing is interpolated.
    """
    output = Output(spark, output_dir)
    join_keys = [*RIG_KEY, "timestamp_norm"]
    cleaned = save_cleaned(load_materialized_panel(spark, data_dir), output)
    steps = select_sensors(to_wide(cleaned, [*join_keys, "t5"]), sensor_ids)
    panel = (
        build_time_grid(cleaned, RIG_KEY, "timestamp_norm")
        .select(*join_keys)
        .join(steps, join_keys, "left")
    )
    panel_with_counts = panel.selectExpr(
        "*", f"{count_non_null(sensor_columns(panel))} AS n_sensors"
    )
    return output.save("cleaned_series_to_panel", panel_with_counts)


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact clipping bounds of the six means and how many values they clip, without cleaning."""
    steps = materialize(load_steps(spark, data_dir))
    return quality.build_clipping_report(
        quality.filter_valid(to_long(steps)), SERIES_MEANS, compute_fleet_bounds(steps)
    )


def approx_winsor_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Report approximate clipping bounds, which take fewer passes on large data, and how many values they clip.

    The valid rows, clipped to these bounds, are written as ``approx_cleaned_series``.
    """
    panel = load_materialized_panel(spark, data_dir)
    bounds = materialize(compute_fleet_bounds(panel, rank_error))
    Output(spark, output_dir).save(
        "approx_cleaned_series", clean_steps(panel, bounds).selectExpr(*SERIES_COLUMNS)
    )
    return quality.build_clipping_report(
        quality.filter_valid(to_long(panel)), SERIES_MEANS, bounds
    )


JOBS = (
    quality_audit,
    range_violations,
    cleaning_losses,
    sensor_coverage,
    clean_and_winsorize,
    cleaned_series_to_panel,
    winsor_bounds,
    approx_winsor_bounds,
)
