"""Reference SQL (DuckDB) for the recurring analytical queries."""

from rigsight.plans.ingestion_sql import LONG_READINGS_SQL, PARSE_LOG_LINES_SQL
from rigsight.plans.inputs_sql import READINGS_SQL, format_each
from rigsight.plans.series_sql import NORMALIZED_SERIES_SQL
from rigsight.schema import MEASURES

HIGH_HEATER_CO_TOTAL_SQL = f"""
    SELECT max(heater_v) AS max_heater_v, max(heater_v) * 0.6e0 AS threshold_v, count(*) FILTER (is_high) AS n_rows,
           sum(co_ppm) FILTER (is_high) AS total_co_ppm, avg(co_ppm) FILTER (is_high) AS avg_co_ppm,
           max(co_ppm) FILTER (is_high) AS max_co_ppm
    FROM (SELECT *, heater_v > max(heater_v) OVER () * 0.6e0 AS is_high FROM ({READINGS_SQL}))"""

SENSOR_STATS_SQL = f"""
    SELECT sensor_id, CAST(sensor_id[2:] AS INTEGER) AS sensor_no, count(resistance_mohm) AS n,
           avg(resistance_mohm) AS mean_res, var_samp(resistance_mohm) AS var_res
    FROM ({LONG_READINGS_SQL}) GROUP BY sensor_id"""

CONDITION_SHARE_SQL = f"""
    SELECT count(*) AS total_rows, count(*) FILTER (co_ppm > 10 AND humidity_rh < 30) AS condition_count,
           100e0 * condition_count / nullif(total_rows, 0) AS percentage
    FROM ({PARSE_LOG_LINES_SQL})"""

MAX_RESISTANCE_BY_VOLTAGE_SQL = f"""
    SELECT volts AS heater_v, max((5 - volts) / volts * 1000000) AS max_r,
           CAST(row_number() OVER (ORDER BY volts) AS INTEGER) AS voltage_rank
    FROM (SELECT CAST(printf('%.2f', heater_v) AS DOUBLE) AS volts FROM ({PARSE_LOG_LINES_SQL}))
    WHERE volts <> 0 GROUP BY volts"""

COARSEN_25_MINUTES_SQL = f"""
    SELECT rig_id, t_start, t_start + INTERVAL 25 MINUTES AS t_end, count(*) AS n_steps,
           avg(co_mean) AS co_mean_25m, avg(rh_mean) AS rh_mean_25m
    FROM (SELECT *, epoch_ms(epoch_ms(timestamp_norm) // 1500000 * 1500000) AS t_start FROM ({NORMALIZED_SERIES_SQL}))
    WHERE sensor_id = 'R10' GROUP BY rig_id, t_start"""

HIGH_HEATER_READINGS_SQL = f"""
    SELECT rig_id, file_path, timestamp_raw, {format_each('{0}', MEASURES)}
    FROM ({READINGS_SQL}) QUALIFY heater_v > max(heater_v) OVER () * 0.6e0"""

RIG_EXPOSURE_REPORT_SQL = f"""
    SELECT rig_id, count(*) AS n_rows, max(heater_v) AS max_heater_v, count(*) FILTER (is_high) AS n_high,
           sum(co_ppm) FILTER (is_high) AS total_co_ppm,
           count(*) FILTER (co_ppm > 10 AND humidity_rh < 30) AS condition_count,
           100e0 * condition_count / n_rows AS percentage
    FROM (SELECT *, heater_v > max(heater_v) OVER (PARTITION BY rig_id) * 0.6e0 AS is_high FROM ({READINGS_SQL}))
    GROUP BY rig_id"""
