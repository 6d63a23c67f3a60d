"""DuckDB SQL queries for the recurrent network's datasets and its persistence baseline."""

from rigsight.plans.inputs_sql import (
    UNNEST_SENSOR_IDS_SQL,
    PANEL_SQL,
    format_each,
    split_sql,
)
from rigsight.schema import SENSOR_COLUMNS, STEP_MEANS

_INPUTS = range(1, len(STEP_MEANS) + 1)
_TARGETS = range(1, len(SENSOR_COLUMNS) + 1)

PANEL_TARGETS_SPLIT_SQL = f"""
    SELECT rig_id, timestamp_norm, row_number() OVER (PARTITION BY rig_id ORDER BY t5) AS row_no,
           {split_sql('rig_id')} AS split, inputs, targets
    FROM (SELECT *, [{format_each('{0}', STEP_MEANS)}] AS inputs,
                 lead([{format_each('{0}', SENSOR_COLUMNS)}]) OVER (PARTITION BY rig_id ORDER BY t5) AS targets
          FROM ({PANEL_SQL}))
    WHERE list_count(inputs) + list_count(targets) = {len(_INPUTS) + len(_TARGETS)}"""


def _scaler_stats_sql(column: str, indices: range) -> str:
    elements = [f"{column}[{index}]" for index in indices]
    stddev_exprs = format_each(
        "CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END", elements
    )
    return f"[{format_each('avg({0})', elements)}] AS {column}_centre, [{stddev_exprs}] AS {column}_std"


STANDARDIZED_PANEL_SQL = f"""
    WITH pairs AS MATERIALIZED ({PANEL_TARGETS_SPLIT_SQL})
    SELECT rig_id, timestamp_norm, split,
           [{format_each('(inputs[{0}] - inputs_centre[{0}]) / inputs_std[{0}]', _INPUTS)}] AS inputs_z,
           [{format_each('(targets[{0}] - targets_centre[{0}]) / targets_std[{0}]', _TARGETS)}] AS targets_z
    FROM pairs JOIN (SELECT rig_id, {_scaler_stats_sql('inputs', _INPUTS)}, {_scaler_stats_sql('targets', _TARGETS)}
                     FROM pairs WHERE split = 'train' GROUP BY rig_id) USING (rig_id)"""

SEQUENCE_WINDOWS_SQL = f"""
    SELECT rig_id, split, row_number() OVER in_order - 143 AS window_no,
           lag(timestamp_norm, 143) OVER in_order AS first_ts, timestamp_norm AS last_ts,
           CAST(lag(inputs_z, 143) OVER in_order AS FLOAT[]) AS x_first, CAST(inputs_z AS FLOAT[]) AS x_last,
           CAST([{format_each('avg(inputs_z[{0}]) OVER (in_order ROWS 143 PRECEDING)', _INPUTS)}] AS FLOAT[]) AS x_mean,
           CAST(targets_z AS FLOAT[]) AS y
    FROM ({STANDARDIZED_PANEL_SQL}) WINDOW in_order AS (PARTITION BY rig_id, split ORDER BY timestamp_norm)
    QUALIFY window_no >= 1 AND lead(timestamp_norm) OVER in_order IS NOT NULL"""

PERSISTENCE_FORECAST_SQL = f"""
    SELECT rig_id, {UNNEST_SENSOR_IDS_SQL}, timestamp_norm, timestamp_norm + INTERVAL 5 MINUTES AS target_norm,
           unnest(targets) AS y, unnest(inputs[6:]) AS yhat
    FROM ({PANEL_TARGETS_SPLIT_SQL}) WHERE split = 'test'"""
