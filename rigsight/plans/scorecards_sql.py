"""DuckDB SQL queries for evaluation metrics on logged forecasts."""

from rigsight.plans.inputs_sql import format_each, metrics_sql

FORECAST_LOG_SQL = (
    "SELECT DISTINCT * FROM forecast_log WHERE isfinite(y) AND isfinite(yhat)"
)

_EXPLODED_PANEL_FORECASTS_SQL = """
    SELECT rig_id, 'R' || j AS sensor_id, 'gru' AS model_name, step_ts,
           CAST(y[j] AS DOUBLE) AS y, CAST(yhat[j] AS DOUBLE) AS yhat
    FROM (SELECT *, unnest(range(1, 15)) AS j FROM (SELECT DISTINCT * FROM panel_forecasts))"""

_VALID_PANEL_FORECASTS_SQL = f"SELECT * FROM ({_EXPLODED_PANEL_FORECASTS_SQL}) WHERE isfinite(y) AND isfinite(yhat)"

_COMBINED_FORECASTS_SQL = f"""
    SELECT 'forecast_log' AS log_name, * FROM ({FORECAST_LOG_SQL})
    UNION ALL BY NAME SELECT 'panel_forecasts' AS log_name, * FROM ({_VALID_PANEL_FORECASTS_SQL})"""

_METRIC_COLUMNS = ["n", "mae", "mape", "rmse", "r2"]

FORECAST_METRICS_SQL = metrics_sql(FORECAST_LOG_SQL, "rig_id, sensor_id, model_name")

METRICS_BY_MODEL_SQL = f"""
    WITH scores AS ({FORECAST_METRICS_SQL})
    SELECT rig_id, sensor_id, {format_each('lr.{0} AS lr_{0}', _METRIC_COLUMNS)}, {format_each('rf.{0} AS rf_{0}', _METRIC_COLUMNS)}
    FROM (SELECT * FROM scores WHERE model_name = 'lr') AS lr
    FULL JOIN (SELECT * FROM scores WHERE model_name = 'rf') AS rf USING (rig_id, sensor_id)"""

METRICS_SUMMARY_SQL = f"""
    SELECT rig_id, model_name, metric, count(*) AS n_sensors, avg(score) AS mean_score, stddev_samp(score) AS std_score
    FROM (SELECT *, unnest(['mae', 'mape', 'rmse', 'r2']) AS metric, unnest([mae, mape, rmse, r2]) AS score
          FROM ({FORECAST_METRICS_SQL}))
    GROUP BY rig_id, model_name, metric"""

MULTI_OUTPUT_METRICS_SQL = metrics_sql(_VALID_PANEL_FORECASTS_SQL, "sensor_id")

COMBINED_SCORECARD_SQL = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY rmse, model_name, log_name) AS INTEGER)
               AS rmse_rank
    FROM ({metrics_sql(_COMBINED_FORECASTS_SQL, 'log_name, sensor_id, model_name')})"""

COMPARE_TO_BASELINE_SQL = f"""
    WITH sensors AS (
        SELECT later.rig_id, count(*) AS n, sqrt(avg((later.yhat - later.y) ** 2)) AS model,
               sqrt(avg((earlier.y - later.y) ** 2)) AS baseline
        FROM ({_VALID_PANEL_FORECASTS_SQL}) AS later JOIN ({_EXPLODED_PANEL_FORECASTS_SQL}) AS earlier
          ON earlier.rig_id = later.rig_id AND earlier.sensor_id = later.sensor_id
         AND epoch_us(earlier.step_ts) = epoch_us(later.step_ts) - 300000000
        WHERE isfinite(earlier.y) GROUP BY later.rig_id, later.sensor_id)
    SELECT rig_id, CAST(sum(n) AS BIGINT) AS n, CAST(count(*) AS INTEGER) AS n_sensors, avg(model) AS model_rmse,
           avg(baseline) AS baseline_rmse, model_rmse < baseline_rmse AS beats_baseline
    FROM sensors GROUP BY rig_id"""

FORECAST_TRACE_SQL = f"""
    SELECT log_name, rig_id, model_name,
           row_number() OVER (PARTITION BY log_name, rig_id, model_name ORDER BY points.step_ts) - 1 AS point_no,
           make_timestamp(epoch_us(points.step_ts)) AS step_ts, y, yhat
    FROM ({_COMBINED_FORECASTS_SQL}) AS points WHERE sensor_id = 'R10'
    QUALIFY log_name = 'forecast_log' OR point_no < 300"""
