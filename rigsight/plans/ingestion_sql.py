"""Reference SQL (DuckDB) for the ingestion jobs."""

from rigsight.plans.inputs_sql import (
    UNNEST_RESISTANCES_SQL,
    UNNEST_SENSOR_IDS_SQL,
    READINGS_SQL,
    RUN_START_SQL,
    format_each,
    field_sql,
    unpivot_sql,
    parse_number_sql,
    panel_sql,
    add_timestamps_sql,
)
from rigsight.schema import CONTEXT_MEASURES, RUN_FIELDS

_RUN_FIELDS_SQL = ", ".join(
    f"{field_sql(position)} AS {name}" for position, name in enumerate(RUN_FIELDS, 1)
)

INGEST_RUN_FILES_SQL = add_timestamps_sql(f"""
    SELECT rig_id, file_path, {_RUN_FIELDS_SQL} FROM log_lines WHERE regexp_matches(line_text, '[^\\x00-\\x20]')
    QUALIFY row_number() OVER (PARTITION BY rig_id, file_path ORDER BY line_no) > 1""")

RUN_FILES_TO_SERIES_SQL = unpivot_sql(panel_sql(INGEST_RUN_FILES_SQL))

MERGE_NEW_RUN_FILES_SQL = unpivot_sql(
    panel_sql(
        f"""SELECT *, false AS is_new FROM ({READINGS_SQL})
            UNION ALL BY NAME SELECT *, true AS is_new FROM ({INGEST_RUN_FILES_SQL})""",
        """, count(*) AS n_readings,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
               AS merge_state""",
    ),
    ", n_readings, merge_state",
)

PARSE_LOG_LINES_SQL = f"""
    SELECT rig_id, file_path, line_no,
           {field_sql(2)} AS co_ppm, {field_sql(3)} AS humidity_rh, {field_sql(6)} AS heater_v
    FROM log_lines WHERE NOT starts_with(line_text, 'Time')"""

_CLASS_COUNTS_SQL = format_each(
    "count(*) FILTER (line_class = '{0}') AS n_{0}",
    ["header", "blank", "short", "long", "unreadable", "good"],
)

LOG_DEFECT_REPORT_SQL = f"""
    WITH classified AS (
        SELECT rig_id, file_path, string_split(line_text, ',') AS fields,
               CASE WHEN starts_with(line_text, 'Time') THEN 'header'
                    WHEN trim(line_text, ' ') = '' THEN 'blank'
                    WHEN len(fields) < 20 THEN 'short'
                    WHEN len(fields) > 20 THEN 'long'
                    WHEN list_count([{parse_number_sql('piece')} FOR piece IN fields]) < 20 THEN 'unreadable'
                    ELSE 'good' END AS line_class
        FROM log_lines)
    SELECT rig_id, file_path, {RUN_START_SQL} IS NOT NULL AS has_start, count(*) AS n_lines, {_CLASS_COUNTS_SQL}
    FROM classified GROUP BY rig_id, file_path"""

RUN_CATALOG_SQL = f"""
    SELECT rig_id, file_path, start_ts, min(timestamp_raw) AS first_ts, max(timestamp_raw) AS last_ts,
           count(*) AS n_rows, count(*) - count(timestamp_raw) AS n_untimed, count(DISTINCT received_at) AS n_uploads
    FROM ({READINGS_SQL}) GROUP BY rig_id, file_path, start_ts"""

LONG_READINGS_SQL = f"""
    SELECT rig_id, timestamp_raw, {format_each('{0}', CONTEXT_MEASURES)},
           {UNNEST_SENSOR_IDS_SQL}, {UNNEST_RESISTANCES_SQL} AS resistance_mohm
    FROM ({READINGS_SQL})"""
