"""Reference SQL (DuckDB) for the probe jobs that can be expressed in SQL."""

REGULARIZE_SERIES_SQL = """
    WITH points AS (SELECT series_id, epoch_us(ts) AS micros, measurement FROM series_points WHERE ts IS NOT NULL),
    grid AS (
        SELECT series_id, unnest(generate_series(min(micros), max(micros), 300000000)) AS micros
        FROM points GROUP BY series_id)
    SELECT grid.series_id, make_timestamp(grid.micros) AS ts, count(points.micros) AS n_points,
           avg(measurement) FILTER (isfinite(measurement)) AS measurement
    FROM grid LEFT JOIN points ON grid.series_id = points.series_id AND grid.micros = points.micros
    GROUP BY grid.series_id, grid.micros"""

INTERPOLATE_SERIES_SQL = f"""
    WITH known AS (
        SELECT *, CASE WHEN measurement IS NOT NULL THEN epoch_us(ts) END AS known_at FROM ({REGULARIZE_SERIES_SQL})),
    framed AS (
        SELECT *, last_value(measurement IGNORE NULLS) OVER earlier AS v0, max(known_at) OVER earlier AS t0,
               last_value(measurement IGNORE NULLS) OVER later AS v1, min(known_at) OVER later AS t1
        FROM known
        WINDOW earlier AS (PARTITION BY series_id ORDER BY ts), later AS (PARTITION BY series_id ORDER BY ts DESC))
    SELECT series_id, ts, coalesce(measurement, v0 + (v1 - v0) * (epoch_us(ts) - t0) / (t1 - t0), v0) AS filled,
           measurement IS NULL AND v0 IS NOT NULL AS was_filled
    FROM framed"""

SERIES_CHANGES_SQL = f"""
    SELECT series_id, ts, measurement, measurement - lag(measurement) OVER in_order AS step_diff,
           avg(measurement) OVER (in_order ROWS 4 PRECEDING) AS rolling_mean
    FROM ({REGULARIZE_SERIES_SQL}) WINDOW in_order AS (PARTITION BY series_id ORDER BY ts)"""

SERIES_ACF_SQL = f"""
    WITH centred AS MATERIALIZED (
        SELECT series_id, row_number() OVER (whole ORDER BY ts) AS t, count(*) OVER whole AS n,
               CASE WHEN min(filled) OVER whole < max(filled) OVER whole THEN filled - avg(filled) OVER whole END AS x
        FROM ({INTERPOLATE_SERIES_SQL}) WHERE filled IS NOT NULL WINDOW whole AS (PARTITION BY series_id)),
    sums AS (
        SELECT later.series_id, CAST(k AS INTEGER) AS lag_steps, later.n, sum(later.x * earlier.x) AS products
        FROM (SELECT *, unnest(range(least(145, t))) AS k FROM centred) AS later
        JOIN centred AS earlier ON earlier.series_id = later.series_id AND earlier.t = later.t - k
        GROUP BY 1, 2, 3),
    scaled AS (
        SELECT *, products / first_value(products) OVER (PARTITION BY series_id ORDER BY lag_steps) AS acf FROM sums),
    margins AS (
        SELECT *, sign(lag_steps) * 1.959964e0 * sqrt((1 + 2 * coalesce(sum(acf * acf) FILTER (lag_steps > 0) OVER (
                      PARTITION BY series_id ORDER BY lag_steps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                  ), 0)) / n) AS margin
        FROM scaled)
    SELECT series_id, lag_steps, n, acf, acf - margin AS ci_low, acf + margin AS ci_high FROM margins"""
