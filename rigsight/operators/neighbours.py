"""Lags, leads, differences and rolling means of a numbered series.

Each is described by a :class:`WindowExpression`, so that any number of them share one shuffle::

    with_window_columns(panel, ["rig_id"], {"temp_diff": difference("temp_mean"), "r1_next": lead("r1")})
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rigsight.operators.ordering import over, assign_overlapping_blocks, step_block


@dataclass(frozen=True)
class WindowExpression:
    """A window expression and the number of preceding and following steps it needs.

    In ``sql``, ``{ordered}`` is a placeholder for the window ordered by step, and ``{framed}`` for the
    same window with a frame of ``before`` preceding and ``after`` following rows.
    """

    sql: str
    before: int = 0
    after: int = 0


def lag(value_expr: str, steps: int = 1) -> WindowExpression:
    """Return the expression for the value ``steps`` steps earlier."""
    return WindowExpression(f"lag({value_expr}, {steps}) {{ordered}}", before=steps)


def lead(value_expr: str, steps: int = 1) -> WindowExpression:
    """Return the expression for the value ``steps`` steps later."""
    return WindowExpression(f"lead({value_expr}, {steps}) {{ordered}}", after=steps)


def difference(value_expr: str) -> WindowExpression:
    """Return the expression for the first difference; null if the current or previous value is null."""
    return WindowExpression(f"{value_expr} - lag({value_expr}) {{ordered}}", before=1)


def rolling_mean(
    value_expr: str, window_size: int = 5, min_periods: int = 1
) -> WindowExpression:
    """Return the expression for a trailing mean; null with fewer than ``min_periods`` non-null values."""
    sql = f"avg({value_expr}) {{framed}}"
    if min_periods > 1:
        sql = f"if(count({value_expr}) {{framed}} >= {min_periods}, {sql}, NULL)"
    return WindowExpression(sql, before=window_size - 1)


def with_window_columns(
    series: DataFrame,
    keys: Sequence[str],
    window_exprs: Mapping[str, WindowExpression],
    keep_block: bool = False,
) -> DataFrame:
    """Add the named window columns, computed in overlapping blocks of the series.

    The result is partitioned by key and ``block``. Set ``keep_block`` to retain that column and run
    further blockwise operators without another shuffle.
    """
    block_keys = [*keys, "block"]
    select_exprs = []
    for name, expr in window_exprs.items():
        framed_window = over(
            block_keys, "step_no", f"{expr.before} PRECEDING AND {expr.after} FOLLOWING"
        )
        select_exprs.append(
            expr.sql.format(ordered=over(block_keys, "step_no"), framed=framed_window)
            + f" AS {name}"
        )
    lookback = max(expr.before for expr in window_exprs.values())
    lookahead = max(expr.after for expr in window_exprs.values())
    result = (
        assign_overlapping_blocks(series, lookback, lookahead)
        .selectExpr("*", *select_exprs)
        .filter(f"block = {step_block()}")
    )
    return result if keep_block else result.drop("block")
