"""Evaluation metrics for forecast rows with an actual value ``y`` and a prediction ``yhat``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rigsight.functions.numbers import is_finite
from rigsight.functions.times import add_seconds
from rigsight.operators.groups import summarize
from rigsight.operators.reshape import melt
from rigsight.schema import STEP_SECONDS

METRICS = ("mae", "mape", "rmse", "r2")

# Keeps MAPE and R squared finite when the actual values are zero or constant.
_MIN_DIVISOR = "1e-9"


def rmse_expr(forecast_col: str) -> str:
    """Return the SQL aggregate for the root mean squared error of a forecast column."""
    return f"sqrt(avg(({forecast_col} - y) * ({forecast_col} - y)))"


def filter_finite_forecasts(
    forecasts: DataFrame, columns: Sequence[str] = ("y", "yhat")
) -> DataFrame:
    """Keep the rows whose actual and predicted values are finite."""
    return forecasts.filter(" AND ".join(map(is_finite, columns)))


def score_forecasts(
    forecasts: DataFrame, keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Return each group's count ``n``, its ``METRICS`` and any extra aggregates. ``mape`` is a fraction."""
    return summarize(
        forecasts,
        keys,
        n="count(*)",
        mae="avg(abs(yhat - y))",
        mape=f"avg(abs(yhat - y) / greatest(abs(y), {_MIN_DIVISOR}))",
        rmse=rmse_expr("yhat"),
        r2=f"1 - sum((yhat - y) * (yhat - y)) / greatest(var_pop(y) * count(*), {_MIN_DIVISOR})",
        **extra_aggregates,
    )


def with_persistence(
    forecast_log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Add the ``persistence`` baseline: the actual value exactly one step earlier. Unmatched rows are dropped."""
    lagged = forecast_log.selectExpr(
        *keys,
        f"{add_seconds(time_col, step_seconds)} AS {time_col}",
        "y AS persistence",
    )
    return forecast_log.join(lagged, [*keys, time_col])


def pivot_model_scores(
    scores: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Pivot model scores to one row per key, with a column ``<model>_<metric>`` for each pair."""
    pivot_exprs = {
        f"{model}_{metric}": f"max({metric}) FILTER (WHERE model_name = '{model}')"
        for model in models
        for metric in metrics
    }
    return summarize(
        scores.filter(scores["model_name"].isin(*models)), keys, **pivot_exprs
    )


def summarize_scores(
    scores: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return, per key and ``metric``, the mean and sample standard deviation of the sensors' scores."""
    long_scores = melt(scores.select(*keys, *metrics), metrics, "metric", "score")
    return summarize(
        long_scores,
        [*keys, "metric"],
        n_sensors="count(score)",
        mean_score="avg(score)",
        std_score="stddev_samp(score)",
    )
