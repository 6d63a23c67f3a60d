"""Reference SQL (DuckDB) for the auditing and cleaning jobs."""

from rigsight.plans.inputs_sql import format_each
from rigsight.plans.series_sql import NORMALIZED_SERIES_SQL
from rigsight.schema import CONTEXT_MEANS, SENSOR_COLUMNS, SERIES_MEANS

_VALIDATED_SQL = f"""
    SELECT *,
           concat_ws(',', CASE WHEN rh_mean < 0 THEN 'rh_low' END, CASE WHEN rh_mean > 100 THEN 'rh_high' END,
                     CASE WHEN co_mean < 0 THEN 'co_low' END, CASE WHEN heater_v_mean <= 0 THEN 'heater_low' END,
                     CASE WHEN heater_v_mean > 1.2e0 THEN 'heater_high' END,
                     CASE WHEN res_mean <= 0 THEN 'res_low' END) AS broken_rules,
           (rh_mean BETWEEN 0 AND 100) IS TRUE AS rh_ok, (co_mean >= 0) IS TRUE AS co_ok,
           (temp_mean BETWEEN -30 AND 80) IS TRUE AS temp_ok, (flow_mean > 0) IS TRUE AS flow_ok,
           (heater_v_mean > 0 AND heater_v_mean <= 1.2e0) IS TRUE AS heater_v_ok, (res_mean > 0) IS TRUE AS res_ok,
           rh_ok AND co_ok AND temp_ok AND flow_ok AND heater_v_ok AND res_ok AS is_valid
    FROM ({NORMALIZED_SERIES_SQL})"""

QUALITY_AUDIT_SQL = f"""
    SELECT count(*) AS n_rows,
           {format_each('count(*) - count({0}_mean) AS null_{0}', ['co', 'rh', 'temp', 'heater_v', 'res'])},
           count(*) FILTER (broken_rules <> '') AS bad_rows
    FROM ({_VALIDATED_SQL})"""

RANGE_VIOLATIONS_SQL = f"""
    SELECT rig_id, sensor_id, t5, co_mean, rh_mean, heater_v_mean, res_mean, broken_rules
    FROM ({_VALIDATED_SQL}) WHERE broken_rules <> ''"""

CLEANING_LOSSES_SQL = f"""
    SELECT rig_id, count(*) AS n_rows, count(*) FILTER (is_valid) AS n_kept,
           count(*) FILTER (NOT is_valid) AS n_dropped,
           count(*) FILTER (NOT is_valid AND broken_rules = '') AS n_unaudited,
           {format_each('count(*) FILTER (NOT {0}_ok) AS fail_{0}', ['rh', 'co', 'temp', 'flow', 'heater_v', 'res'])}
    FROM ({_VALIDATED_SQL}) GROUP BY rig_id"""

SENSOR_COVERAGE_SQL = f"""
    WITH stretches AS (
        SELECT *, count(res_mean) OVER (PARTITION BY rig_id, sensor_id ORDER BY t5) AS stretch
        FROM ({NORMALIZED_SERIES_SQL})),
    measured AS (
        SELECT *, count(*) FILTER (res_mean IS NULL) OVER (PARTITION BY rig_id, sensor_id, stretch) AS outage
        FROM stretches)
    SELECT rig_id, sensor_id, CAST(sensor_id[2:] AS INTEGER) AS sensor_no, count(*) AS n_steps,
           count(*) - count(res_mean) AS n_missing, min(t5) FILTER (res_mean IS NOT NULL) AS first_t5,
           max(t5) FILTER (res_mean IS NOT NULL) AS last_t5, max(outage) AS longest_outage
    FROM measured GROUP BY rig_id, sensor_id"""

_SORTED_LIST_EXPRS = format_each("list({0} ORDER BY {0})", SERIES_MEANS)

WINSOR_BOUNDS_SQL = f"""
    SELECT column_name, n, sorted[(n + 99) // 100] AS bound_low, sorted[(99 * n + 99) // 100] AS bound_high,
           coalesce(len([x FOR x IN sorted IF x < bound_low]), 0) AS n_raised,
           coalesce(len([x FOR x IN sorted IF x > bound_high]), 0) AS n_lowered
    FROM (SELECT unnest({list(SERIES_MEANS)}) AS column_name, count(*) AS n, unnest([{_SORTED_LIST_EXPRS}]) AS sorted
          FROM ({_VALIDATED_SQL}) WHERE is_valid)"""

_CLIP_EXPRS = format_each(
    "least(greatest({0}, (SELECT bound_low FROM bounds WHERE column_name = '{0}')), "
    "(SELECT bound_high FROM bounds WHERE column_name = '{0}')) AS {0}",
    SERIES_MEANS,
)

CLEAN_AND_WINSORIZE_SQL = f"""
    WITH bounds AS MATERIALIZED (SELECT column_name, bound_low, bound_high FROM ({WINSOR_BOUNDS_SQL}))
    SELECT rig_id, sensor_id, t5, timestamp_norm, {_CLIP_EXPRS} FROM ({_VALIDATED_SQL}) WHERE is_valid"""

_PIVOT_EXPRS = format_each(
    "max(res_mean) FILTER (lower(sensor_id) = '{0}') AS {0}", SENSOR_COLUMNS
)

CLEANED_SERIES_TO_PANEL_SQL = f"""
    WITH cleaned AS MATERIALIZED ({CLEAN_AND_WINSORIZE_SQL}),
    grid AS (
        SELECT rig_id,
               unnest(generate_series(min(timestamp_norm), max(timestamp_norm), INTERVAL 5 MINUTE)) AS timestamp_norm
        FROM cleaned GROUP BY rig_id)
    SELECT rig_id, timestamp_norm, {format_each('min({0}) AS {0}', ['t5', *CONTEXT_MEANS])}, {_PIVOT_EXPRS},
           count(res_mean) AS n_sensors
    FROM grid LEFT JOIN cleaned USING (rig_id, timestamp_norm) GROUP BY rig_id, timestamp_norm"""
