"""Time grid alignment and gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rigsight.functions.times import MICROS_PER_SECOND, add_seconds
from rigsight.operators import ordering
from rigsight.operators.groups import summarize
from rigsight.operators.ordering import over, step_block
from rigsight.schema import STEP_SECONDS
from rigsight.workspace import task_count


def build_time_grid(
    df: DataFrame, keys: Sequence[str], time_col: str, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Return a numbered series of timestamps, one step apart, from each key's earliest to at most its latest."""
    span_micros = f"unix_micros(max({time_col})) - unix_micros(min({time_col}))"
    extents = summarize(
        df,
        keys,
        origin=f"min({time_col})",
        n_steps=f"({span_micros}) div {step_seconds * MICROS_PER_SECOND} + 1",
    )
    block_size = ordering.BLOCK_STEPS
    return (
        extents.selectExpr(
            "*", f"explode(sequence(0L, n_steps - 1, {block_size}L)) AS first_step"
        )
        .repartition(task_count(df.sparkSession), *keys, "first_step")
        .selectExpr(
            "*",
            f"explode(sequence(first_step, least(first_step + {block_size}, n_steps) - 1)) AS step_no",
        )
        .selectExpr(
            *keys,
            f"{add_seconds('origin', f'step_no * {step_seconds}')} AS {time_col}",
            "step_no",
            "n_steps",
        )
    )


def align_to_grid(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Return a numbered series on a regular grid from each key's earliest timestamp to at most its latest.

    Each grid row has the count ``n_points`` and the mean of the points at exactly its timestamp.
    Points with an off-grid or null timestamp are dropped.
    """
    timestamped = points.filter(f"{time_col} IS NOT NULL")
    grid = build_time_grid(timestamped, keys, time_col, step_seconds)
    point_stats = summarize(
        timestamped,
        [*keys, time_col],
        n_points="count(*)",
        **{value_col: f"avg({value_col})"},
    )
    return grid.join(point_stats, [*keys, time_col], "left").fillna({"n_points": 0})


def _fill_gaps(series: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``filled``, plus ``first_step`` and ``first_value`` for each key's first non-null value."""
    block_keys = [*keys, "_block"]
    blocked = series.selectExpr(
        "*",
        f"{step_block()} AS _block",
        f"if({value_col} IS NULL, NULL, step_no) AS _at",
    )

    block_boundaries = summarize(
        blocked,
        block_keys,
        head_at="min(_at)",
        head=f"min_by({value_col}, _at)",
        tail_at="max(_at)",
        tail=f"max_by({value_col}, _at)",
    )
    cross_block_window = f"IGNORE NULLS {over(keys, '_block')}"
    cross_block_neighbours = block_boundaries.selectExpr(
        *block_keys,
        f"lag(tail_at) {cross_block_window} AS _outer_from_at",
        f"lag(tail) {cross_block_window} AS _outer_from",
        f"lead(head_at) {cross_block_window} AS _outer_to_at",
        f"lead(head) {cross_block_window} AS _outer_to",
        f"first(head_at) {cross_block_window} AS first_step",
        f"first(head) {cross_block_window} AS first_value",
    )

    in_block_window = f"IGNORE NULLS {over(block_keys, 'step_no')}"
    in_block_neighbours = blocked.selectExpr(
        "*",
        f"lag(_at) {in_block_window} AS _inner_from_at",
        f"lag({value_col}) {in_block_window} AS _inner_from",
        f"lead(_at) {in_block_window} AS _inner_to_at",
        f"lead({value_col}) {in_block_window} AS _inner_to",
    )
    endpoint_exprs = (
        f"coalesce(_inner_{suffix}, _outer_{suffix}) AS _{suffix}"
        for suffix in ("from_at", "from", "to_at", "to")
    )
    interpolation_expr = (
        "_from + (_to - _from) / (_to_at - _from_at) * (step_no - _from_at)"
    )
    return (
        in_block_neighbours.join(cross_block_neighbours, block_keys)
        .selectExpr("*", *endpoint_exprs)
        .selectExpr(
            *series.columns,
            f"coalesce({value_col}, {interpolation_expr}, _from) AS filled",
            "first_step",
            "first_value",
        )
    )


def interpolate(series: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``filled`` to a numbered series: the value, linearly interpolated across gaps of any length.

    Trailing nulls are forward-filled, and leading nulls stay null.
    """
    return _fill_gaps(series, keys, value_col).drop("first_step", "first_value")


def interpolate_and_trim(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Prepare a numbered series for diagnostics: interpolate it and drop its leading nulls.

    The result is renumbered, with its values in ``observed`` and the first of them in ``first_value``.
    """
    return (
        _fill_gaps(
            series.select(*keys, *passthrough_cols, "step_no", "n_steps", value_col),
            keys,
            value_col,
        )
        .filter("step_no >= first_step")
        .selectExpr(
            *keys,
            *passthrough_cols,
            "step_no - first_step AS step_no",
            "n_steps - first_step AS n_steps",
            "filled AS observed",
            "first_value",
        )
    )
