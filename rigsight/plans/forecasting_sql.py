"""Reference SQL (DuckDB) for the per-sensor forecasting jobs that need no fitted model."""

from rigsight.operators.datasets import FEATURES, LAGS
from rigsight.plans.inputs_sql import format_each, metrics_sql, split_sql
from rigsight.plans.series_sql import NORMALIZED_SERIES_SQL

_HAS_ALL_FEATURES = format_each("{0} IS NOT NULL", FEATURES, " AND ")

_SUPERVISED_SQL = f"""
    SELECT *, {split_sql('rig_id, sensor_id')} AS split
    FROM (SELECT *, avg(res_mean) OVER (in_order ROWS 4 PRECEDING) AS res_rolling,
                 lead(res_mean) OVER in_order AS y_next,
                 {format_each('lag(res_mean, {0}) OVER in_order AS res_lag{0}', LAGS)}
          FROM ({NORMALIZED_SERIES_SQL}) WINDOW in_order AS (PARTITION BY rig_id, sensor_id ORDER BY t5))
    WHERE y_next IS NOT NULL AND {format_each('res_lag{0} IS NOT NULL', LAGS, ' AND ')}"""

SUPERVISED_TABLE_SQL = f"SELECT * EXCLUDE (res_rolling) FROM ({_SUPERVISED_SQL})"

SPLIT_COUNTS_SQL = f"""
    SELECT coalesce(rows.sensor_id, 'all') AS sensor_id, coalesce(rows.split, 'all') AS split,
           count(*) AS n_rows, count(*) FILTER ({_HAS_ALL_FEATURES}) AS n_usable
    FROM ({_SUPERVISED_SQL}) AS rows GROUP BY ROLLUP (rows.split, rows.sensor_id)"""

_SCALING_STATS_EXPRS = format_each(
    "avg({0}) AS {0}_centre, CASE WHEN min({0}) < max({0}) THEN stddev_samp({0}) END AS {0}_std",
    FEATURES,
)

SCALED_FEATURES_SQL = f"""
    WITH usable AS MATERIALIZED (SELECT * FROM ({_SUPERVISED_SQL}) WHERE {_HAS_ALL_FEATURES})
    SELECT rig_id, sensor_id, timestamp_norm, split,
           [{format_each('coalesce(({0} - {0}_centre) / {0}_std, 0)', FEATURES)}] AS features, y_next
    FROM usable JOIN (SELECT sensor_id, {_SCALING_STATS_EXPRS} FROM usable WHERE split = 'train' GROUP BY sensor_id)
    USING (sensor_id)"""

BASELINE_SCORECARD_SQL = metrics_sql(
    f"""SELECT sensor_id, unnest(['persistence', 'rolling_mean']) AS model_name,
               y_next AS y, unnest([res_mean, res_rolling]) AS yhat
        FROM ({_SUPERVISED_SQL}) WHERE split = 'test' AND {_HAS_ALL_FEATURES}""",
    "sensor_id, model_name",
)
