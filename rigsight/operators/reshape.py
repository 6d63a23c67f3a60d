"""Reshaping between wide format (one column per sensor) and long format (one row per sensor)."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rigsight.functions.rowwise import array_of
from rigsight.operators.groups import summarize
from rigsight.schema import CONTEXT_MEANS, SENSOR_IDS


def sensor_columns(df: DataFrame) -> list[str]:
    """Return the names of a wide table's sensor columns, in numeric order."""
    names = [name for name in df.columns if re.fullmatch(r"[rR]\d+", name)]
    return sorted(names, key=lambda name: int(name[1:]))


def select_sensors(wide_df: DataFrame, sensor_ids: Sequence[str]) -> DataFrame:
    """Drop the columns of sensors not in ``sensor_ids`` from a wide table."""
    columns_by_sensor = {name.upper(): name for name in sensor_columns(wide_df)}
    if unknown_ids := set(sensor_ids) - set(columns_by_sensor):
        raise ValueError(f"Unknown sensors: {sorted(unknown_ids)}")
    return wide_df.drop(
        *(
            name
            for sensor_id, name in columns_by_sensor.items()
            if sensor_id not in sensor_ids
        )
    )


def melt(
    df: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot columns into label-value rows, keeping nulls. ``columns`` may map labels to column names."""
    columns_by_label = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    passthrough_cols = [
        name for name in df.columns if name not in columns_by_label.values()
    ]
    # Exploding one array generates far less code than ``stack`` or ``unpivot``, and runs faster.
    exploded = df.selectExpr(
        *passthrough_cols,
        f"posexplode({array_of(columns_by_label.values())}) AS (_place, {value_col})",
    )
    return exploded.selectExpr(
        *passthrough_cols,
        f"{array_of(map(repr, columns_by_label))}[_place] AS {label_col}",
        value_col,
    )


def fill_missing_labels(
    summary: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label, with nulls for labels missing from the summary."""
    expected_labels = summary.sparkSession.sql(
        f"SELECT explode({array_of(map(repr, labels))}) AS {label_col}"
    )
    return expected_labels.join(summary, label_col, "left")


def to_long(wide_df: DataFrame, value_col: str = "res_mean") -> DataFrame:
    """Unpivot the sensor columns into rows of ``sensor_id`` and a value. Other columns are repeated."""
    return melt(
        wide_df,
        {name.upper(): name for name in sensor_columns(wide_df)},
        "sensor_id",
        value_col,
    )


def explode_sensor_arrays(
    df: DataFrame, array_cols: Sequence[str], sensor_ids: Sequence[str] = SENSOR_IDS
) -> DataFrame:
    """Explode arrays with one element per sensor into rows of doubles, each with its ``sensor_id``.

    Missing elements become null, and extra elements are ignored.
    """
    passthrough_cols = [name for name in df.columns if name not in array_cols]
    sensor_ids_expr = array_of(map(repr, sensor_ids))
    return df.selectExpr(
        "*", f"posexplode({sensor_ids_expr}) AS (channel, sensor_id)"
    ).selectExpr(
        *passthrough_cols,
        "sensor_id",
        *(f"double(get({name}, channel)) AS {name}" for name in array_cols),
    )


def to_wide(
    series: DataFrame,
    step_keys: Sequence[str],
    context_cols: Sequence[str] = CONTEXT_MEANS,
    value_col: str = "res_mean",
    sensor_ids: Sequence[str] = SENSOR_IDS,
) -> DataFrame:
    """Pivot a long-format series to one row per step, keeping the context columns that its sensors share."""
    context_aggregates = {name: f"max({name})" for name in context_cols}
    sensor_aggregates = {
        name.lower(): f"max({value_col}) FILTER (WHERE sensor_id = '{name}')"
        for name in sensor_ids
    }
    return summarize(series, step_keys, **context_aggregates, **sensor_aggregates)


def summarize_sensors(
    wide_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per key and sensor, unpivoting only after the wide table is aggregated.

    In each aggregate, ``{r}`` is a placeholder for the sensor's column.
    """
    sensor_cols = sensor_columns(wide_df)
    sensor_aggregates = {
        f"{col}_{name}": sql.format(r=col)
        for col in sensor_cols
        for name, sql in aggregates.items()
    }
    stack_args = ", ".join(
        f"'{col.upper()}', " + ", ".join(f"{col}_{name}" for name in aggregates)
        for col in sensor_cols
    )
    summary = summarize(wide_df, keys, _rows="count(*)", **sensor_aggregates).filter(
        "_rows > 0"
    )
    return summary.selectExpr(
        *keys,
        f"stack({len(sensor_cols)}, {stack_args}) AS (sensor_id, {', '.join(aggregates)})",
    )
