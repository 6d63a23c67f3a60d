"""Shared reference SQL (DuckDB) for the readings and steps that other queries build on. Timestamps are naive UTC."""

from collections.abc import Iterable

from rigsight.schema import (
    CONTEXT_MEANS,
    MEASURES,
    RUN_FIELDS,
    SENSOR_COLUMNS,
    SENSOR_IDS,
    STEP_MEANS,
)


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in a SQL template and join the results."""
    return separator.join(template.format(value) for value in values)


def field_sql(position: int) -> str:
    """Build an expression that parses the log line field at a 1-based position; null if missing or invalid."""
    return parse_number_sql(f"string_split(line_text, ',')[{position}]")


def parse_number_sql(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double; null if invalid."""
    is_decimal = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


RUN_START_SQL = (
    "try_strptime(regexp_extract(file_path, '[0-9]{8}_[0-9]{6}'), '%Y%m%d_%H%M%S')"
)

UNNEST_SENSOR_IDS_SQL = f"unnest({list(SENSOR_IDS)}) AS sensor_id"
UNNEST_RESISTANCES_SQL = f"unnest([{format_each('{0}', SENSOR_COLUMNS)}])"


def add_timestamps_sql(readings_query: str) -> str:
    """Build a query that adds the run start time and the reading timestamp to each row."""
    return f"""
    SELECT rig_id, file_path, start_ts,
           CASE WHEN millis >= 0 AND millis < epoch_ms(TIMESTAMP '10000-01-01')
                THEN epoch_ms(CAST(floor(millis) AS BIGINT)) END AS timestamp_raw,
           * EXCLUDE (rig_id, file_path, start_ts, millis)
    FROM (SELECT *, {RUN_START_SQL} AS start_ts, epoch_ms(start_ts) + 1000 * time_s AS millis FROM ({readings_query}))"""


def panel_sql(readings_query: str, extra_aggregates: str = "") -> str:
    """Build a query that resamples timestamped readings into the wide panel, with optional extra aggregates."""
    mean_exprs = ", ".join(
        f"avg({measure}) AS {alias}" for measure, alias in zip(MEASURES, STEP_MEANS)
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY rig_id ORDER BY t5) - 1 AS step_no,
           TIMESTAMP '2025-09-01' + to_seconds(300 * step_no) AS timestamp_norm
    FROM (SELECT rig_id, epoch_ms(epoch_ms(timestamp_raw) // 300000 * 300000) AS t5, {mean_exprs} {extra_aggregates}
          FROM ({readings_query}) WHERE timestamp_raw IS NOT NULL GROUP BY 1, 2)"""


def unpivot_sql(panel_query: str, extra_columns: str = "") -> str:
    """Build a query that unpivots a panel to long format, with optional extra columns."""
    return f"""
    SELECT rig_id, {UNNEST_SENSOR_IDS_SQL}, t5, timestamp_norm, {format_each('{0}', CONTEXT_MEANS)},
           {UNNEST_RESISTANCES_SQL} AS res_mean {extra_columns}
    FROM ({panel_query})"""


def metrics_sql(forecasts_query: str, keys: str) -> str:
    """Build a query that computes forecast MAE, MAPE, RMSE and R squared per key."""
    return f"""
    SELECT {keys}, count(*) AS n, avg(abs(yhat - y)) AS mae, avg(abs(yhat - y) / greatest(abs(y), 1e-9)) AS mape,
           sqrt(avg((yhat - y) ** 2)) AS rmse,
           1 - sum((yhat - y) ** 2) / greatest(sum((y - y_mean) ** 2), 1e-9) AS r2
    FROM (SELECT *, avg(y) OVER (PARTITION BY {keys}) AS y_mean FROM ({forecasts_query})) GROUP BY {keys}"""


def split_sql(keys: str) -> str:
    """Build an expression that assigns each key's rows to a chronological 70/20/10 train/validation/test split."""
    row_no = f"row_number() OVER (PARTITION BY {keys} ORDER BY t5)"
    row_count = f"count(*) OVER (PARTITION BY {keys})"
    return f"""CASE WHEN {row_no} <= floor({row_count} * 0.7e0) THEN 'train'
                    WHEN {row_no} <= floor({row_count} * 0.9e0) THEN 'val' ELSE 'test' END"""


READINGS_SQL = add_timestamps_sql(f"""
    SELECT rig_id, file_path, received_at, {format_each('CASE WHEN isfinite({0}) THEN {0} END AS {0}', RUN_FIELDS)}
    FROM sensor_readings""")

PANEL_SQL = panel_sql(READINGS_SQL)
