"""Gap handling and diagnostics for the single-channel series of stand-alone probes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rigsight.operators.correlation import (
    autocorrelation,
    correlogram,
    memory,
    partial_autocorrelation,
)
from rigsight.operators.decomposition import COMPONENTS, decompose
from rigsight.operators.gaps import interpolate_and_trim, interpolate, align_to_grid
from rigsight.operators.neighbours import difference, rolling_mean, with_window_columns
from rigsight.operators.profile import outliers
from rigsight.operators.stationarity import unit_root_test
from rigsight.schema import PROBE_KEY
from rigsight.sources.tables import nullify_non_finite, read_table
from rigsight.workspace import materialize


def _load_regularized_series(spark: SparkSession, data_dir: str) -> DataFrame:
    points = nullify_non_finite(
        read_table(spark, data_dir, "series_points"), ["measurement"]
    )
    return align_to_grid(points, PROBE_KEY, "ts", "measurement")


def _load_interpolated_series(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    return interpolate_and_trim(
        _load_regularized_series(spark, data_dir), PROBE_KEY, "measurement", carry
    )


def regularize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each probe series to a 5-minute grid starting at its first point, with null measurements in the gaps."""
    return _load_regularized_series(spark, data_dir).select(
        "series_id", "ts", "n_points", "measurement"
    )


def interpolate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each probe series by linear interpolation over time."""
    return interpolate(
        _load_regularized_series(spark, data_dir), PROBE_KEY, "measurement"
    ).selectExpr(
        "series_id",
        "ts",
        "filled",
        "measurement IS NULL AND filled IS NOT NULL AS was_filled",
    )


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first difference and trailing 25-minute mean of each probe series, without filling gaps."""
    window_columns = {
        "step_diff": difference("measurement"),
        "rolling_mean": rolling_mean("measurement", 5),
    }
    return with_window_columns(
        _load_regularized_series(spark, data_dir), PROBE_KEY, window_columns
    ).select("series_id", "ts", "measurement", *window_columns)


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each probe series into trend, seasonal (11-step period) and residual components with robust STL."""
    return decompose(
        _load_interpolated_series(spark, data_dir, ["ts"]), PROBE_KEY
    ).select("series_id", "ts", "observed", *COMPONENTS)


def residual_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers: points whose STL residual is outside the Tukey fences of their series."""
    return outliers(materialize(stl_decompose(spark, data_dir)), PROBE_KEY, "residual")


def series_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe series' autocorrelation for lags up to 12 hours, with 95% confidence intervals."""
    return autocorrelation(_load_interpolated_series(spark, data_dir), PROBE_KEY)


def series_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe series' partial autocorrelation for lags up to 12 hours, with 95% confidence intervals."""
    return partial_autocorrelation(series_acf(spark, data_dir), PROBE_KEY)


def significant_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the significant lags of each probe series, and estimate how long its autocorrelation persists."""
    return memory(
        correlogram(_load_interpolated_series(spark, data_dir), PROBE_KEY), PROBE_KEY
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each probe series for a unit root with the augmented Dickey-Fuller test."""
    return unit_root_test(_load_interpolated_series(spark, data_dir), PROBE_KEY)


JOBS = (
    regularize_series,
    interpolate_series,
    series_changes,
    stl_decompose,
    residual_spikes,
    series_acf,
    series_pacf,
    significant_lags,
    adf_test,
)
