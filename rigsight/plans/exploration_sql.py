"""Reference SQL (DuckDB) for the exploration jobs that have exact results."""

from rigsight.plans.cleaning_sql import CLEAN_AND_WINSORIZE_SQL


def _tukey_fences_sql(keys: str) -> str:
    return f"""
    WITH cleaned AS MATERIALIZED ({CLEAN_AND_WINSORIZE_SQL})
    SELECT *, q1 - 1.5e0 * (q3 - q1) AS fence_low, q3 + 1.5e0 * (q3 - q1) AS fence_high
    FROM cleaned JOIN (SELECT {keys}, quantile_cont(res_mean, 0.25) AS q1, median(res_mean) AS median_res,
                              quantile_cont(res_mean, 0.75) AS q3
                       FROM cleaned GROUP BY {keys}) USING ({keys})"""


RESISTANCE_BOX_STATS_SQL = f"""
    SELECT sensor_id, count(*) AS n, q1, median_res, q3,
           least(min(res_mean) FILTER (res_mean >= fence_low), q1) AS whisker_low,
           greatest(max(res_mean) FILTER (res_mean <= fence_high), q3) AS whisker_high,
           count(*) FILTER (res_mean < fence_low) AS n_low, count(*) FILTER (res_mean > fence_high) AS n_high
    FROM ({_tukey_fences_sql('sensor_id')}) GROUP BY sensor_id, q1, median_res, q3"""

RESISTANCE_OUTLIERS_SQL = f"""
    SELECT rig_id, sensor_id, t5, res_mean, fence_low, fence_high,
           CASE WHEN res_mean < fence_low THEN 'low' ELSE 'high' END AS side
    FROM ({_tukey_fences_sql('rig_id, sensor_id')}) WHERE res_mean < fence_low - 1e-9 OR res_mean > fence_high + 1e-9"""

CONTEXT_HISTOGRAMS_SQL = f"""
    WITH observed AS MATERIALIZED (
        SELECT unnest(['co_mean', 'temp_mean', 'heater_v_mean']) AS column_name,
               unnest([co_mean, temp_mean, heater_v_mean]) AS x
        FROM ({CLEAN_AND_WINSORIZE_SQL})),
    ranges AS (
        SELECT column_name, CASE WHEN min(x) = max(x) THEN 0.5e0 ELSE 0 END AS widening,
               min(x) - widening AS lo, max(x) + widening AS hi
        FROM observed GROUP BY column_name),
    counts AS (
        SELECT column_name, least(floor(30 * (x - lo) / (hi - lo)), 29) AS place, count(*) AS n
        FROM observed JOIN ranges USING (column_name) GROUP BY 1, 2)
    SELECT column_name, CAST(place AS INTEGER) AS bin_no, lo + place * (hi - lo) / 30 AS bin_low,
           lo + (place + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(30)) AS place FROM ranges) LEFT JOIN counts USING (column_name, place)"""

_SCATTER_PAIRS_SQL = f"""
    SELECT *, unnest(['co_mean', 'rh_mean']) AS x_name, unnest([co_mean, rh_mean]) AS x
    FROM ({CLEAN_AND_WINSORIZE_SQL})"""

SENSOR_SCATTER_PAIRS_SQL = f"SELECT rig_id, timestamp_norm, x_name, x, res_mean FROM ({_SCATTER_PAIRS_SQL}) WHERE sensor_id = 'R10'"

GAS_RESPONSE_FIT_SQL = f"""
    SELECT rig_id, sensor_id, x_name, count(*) AS n,
           CASE WHEN min(x) = max(x) THEN NULL WHEN min(res_mean) = max(res_mean) THEN 0
                ELSE regr_slope(res_mean, x) END AS slope,
           CASE WHEN min(x) = max(x) THEN NULL WHEN min(res_mean) = max(res_mean) THEN min(res_mean)
                ELSE regr_intercept(res_mean, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(res_mean) < max(res_mean) THEN corr(res_mean, x) END AS correlation
    FROM ({_SCATTER_PAIRS_SQL}) GROUP BY rig_id, sensor_id, x_name"""
