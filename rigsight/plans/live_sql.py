"""Reference SQL (DuckDB) for the final state of the live tables after all input is processed."""

from rigsight.operators.datasets import LAGS
from rigsight.plans.ingestion_sql import (
    INGEST_RUN_FILES_SQL,
    LONG_READINGS_SQL,
    PARSE_LOG_LINES_SQL,
)
from rigsight.plans.inputs_sql import PANEL_SQL, READINGS_SQL, format_each, panel_sql
from rigsight.plans.questions_sql import HIGH_HEATER_CO_TOTAL_SQL
from rigsight.plans.scorecards_sql import FORECAST_LOG_SQL
from rigsight.plans.series_sql import NORMALIZED_SERIES_SQL
from rigsight.schema import SENSOR_COLUMNS, STEP_MEANS

STREAM_INGEST_RUN_FILES_SQL = INGEST_RUN_FILES_SQL

STREAM_RESAMPLE_SQL = f"""
    SELECT rig_id, t5, n_readings, {format_each('{0}', STEP_MEANS)}
    FROM ({panel_sql(READINGS_SQL, ', count(*) AS n_readings')})"""

STREAM_QUALITY_ALERTS_SQL = f"""
    SELECT rig_id, t5, alert
    FROM (SELECT rig_id, t5, unnest(['humidity', 'co', 'heater', 'resistance', 'outage']) AS alert,
                 unnest([rh_mean < 0 OR rh_mean > 100, co_mean < 0, heater_v_mean <= 0 OR heater_v_mean > 1.2e0,
                         {format_each('{0} <= 0', SENSOR_COLUMNS, ' OR ')},
                         {format_each('{0} IS NULL', SENSOR_COLUMNS, ' AND ')}]) AS holds
          FROM ({PANEL_SQL}))
    WHERE holds"""

STREAM_LATEST_FEATURES_SQL = f"""
    SELECT * EXCLUDE (timestamp_norm), {format_each('lag(res_mean, {0}) OVER in_order AS res_lag{0}', LAGS)}
    FROM ({NORMALIZED_SERIES_SQL}) WINDOW in_order AS (PARTITION BY rig_id, sensor_id ORDER BY t5)
    QUALIFY lead(t5) OVER in_order IS NULL"""

STREAM_SENSOR_STATS_SQL = f"""
    SELECT rig_id, sensor_id, count(resistance_mohm) AS n, avg(resistance_mohm) AS mean_res,
           var_samp(resistance_mohm) AS var_res
    FROM ({LONG_READINGS_SQL}) GROUP BY rig_id, sensor_id"""

STREAM_HIGH_HEATER_CO_SQL = (
    f"SELECT max_heater_v, n_rows, total_co_ppm FROM ({HIGH_HEATER_CO_TOTAL_SQL})"
)

STREAM_CONDITION_SHARE_SQL = f"""
    SELECT rig_id, count(*) AS total_rows, count(*) FILTER (co_ppm > 10 AND humidity_rh < 30) AS condition_count,
           100e0 * condition_count / total_rows AS percentage
    FROM ({PARSE_LOG_LINES_SQL}) GROUP BY rig_id"""

STREAM_FORECAST_METRICS_SQL = f"""
    SELECT sensor_id, model_name, count(*) AS n, make_timestamp(max(epoch_us(step_ts))) AS last_step_ts,
           avg(abs(yhat - y)) AS mae, avg(abs(yhat - y) / greatest(abs(y), 1e-9)) AS mape,
           sqrt(avg((yhat - y) ** 2)) AS rmse
    FROM ({FORECAST_LOG_SQL}) GROUP BY sensor_id, model_name"""
