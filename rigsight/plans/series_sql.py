"""DuckDB SQL queries for the outputs of the series jobs."""

from rigsight.plans.inputs_sql import PANEL_SQL, format_each, unpivot_sql
from rigsight.schema import SENSOR_COLUMNS, STEP_MEANS

_RESISTANCE_ARRAY_SQL = f"[{format_each('{0}', SENSOR_COLUMNS)}]"

NORMALIZED_SERIES_SQL = unpivot_sql(PANEL_SQL)

WIDE_PANEL_SQL = f"SELECT rig_id, timestamp_norm, t5, {format_each('{0}', STEP_MEANS)} FROM ({PANEL_SQL})"

SERIES_PREVIEW_SQL = f"""
    SELECT rig_id, CAST(row_number() OVER (PARTITION BY rig_id ORDER BY t5, sensor_id) AS INTEGER) AS row_no,
           timestamp_norm, t5, sensor_id, co_mean, heater_v_mean, res_mean
    FROM ({NORMALIZED_SERIES_SQL}) QUALIFY row_no <= 5"""

TIMELINE_PAUSES_SQL = f"""
    SELECT rig_id, pause_start, t5 AS pause_end, date_diff('second', pause_start, t5) // 300 AS missing_bins,
           timestamp_norm AS resumed_norm
    FROM (SELECT *, lag(t5) OVER (PARTITION BY rig_id ORDER BY t5) + INTERVAL 5 MINUTES AS pause_start
          FROM ({PANEL_SQL}))
    WHERE pause_start < t5"""

OUTAGE_STEPS_SQL = f"""
    SELECT rig_id, timestamp_norm, t5, co_mean, rh_mean, temp_mean, heater_v_mean
    FROM ({PANEL_SQL}) WHERE list_count({_RESISTANCE_ARRAY_SQL}) = 0"""

_FEATURES_SQL = f"""
    SELECT *, temp_mean - lag(temp_mean) OVER in_order AS temp_diff,
           CASE WHEN heater_v_mean >= median(heater_v_mean) OVER (PARTITION BY rig_id) THEN 'high' ELSE 'low' END
               AS heater_phase,
           list_avg({_RESISTANCE_ARRAY_SQL}) AS r_mean14,
           avg(co_mean) OVER (in_order ROWS 4 PRECEDING) AS co_roll_25m,
           list_stddev_samp({_RESISTANCE_ARRAY_SQL}) AS r_std14,
           list_count({_RESISTANCE_ARRAY_SQL}) AS n_sensors
    FROM ({PANEL_SQL}) WINDOW in_order AS (PARTITION BY rig_id ORDER BY t5)"""

FEATURE_PANEL_SQL = f"""
    SELECT rig_id, timestamp_norm, {format_each('{0}', STEP_MEANS)},
           temp_diff, heater_phase, r_mean14, co_roll_25m, r_std14, n_sensors
    FROM ({_FEATURES_SQL})"""

PANEL_SEGMENT_SQL = f"""
    SELECT rig_id, selection, row_number() OVER (PARTITION BY rig_id, selection ORDER BY timestamp_norm) - 1 AS step_no,
           timestamp_norm, r_mean14, co_roll_25m
    FROM (SELECT *, unnest(['all', 'complete']) AS selection FROM ({FEATURE_PANEL_SQL}))
    WHERE selection = 'all' OR (r_mean14 IS NOT NULL AND co_roll_25m IS NOT NULL)
    QUALIFY step_no BETWEEN 2000 AND 2599"""

HEATER_PHASE_RESPONSE_SQL = f"""
    SELECT rig_id, sensor_id, heater_phase, count(*) AS n_steps, count(res_mean) AS n,
           avg(res_mean) AS mean_res, var_samp(res_mean) AS var_res
    FROM ({unpivot_sql(_FEATURES_SQL, ', heater_phase')}) GROUP BY rig_id, sensor_id, heater_phase"""
