"""Ranks and running totals that scale to heavily skewed keys.

A plain window sorts all rows of a key in one task. Here each key is split into ordered blocks, each
block is sorted independently, and a prefix sum over one row per block supplies the offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rigsight.functions.times import MICROS_PER_SECOND
from rigsight.operators.groups import summarize
from rigsight.schema import STEP_SECONDS

# Keeps a block and its overlap under the window operator's in-memory buffer threshold of 4096 rows.
BLOCK_STEPS = 4000


def over(
    partition_by: Sequence[str], order_by: str | None = None, frame: str | None = None
) -> str:
    """Return the ``OVER`` clause of a window function; ``frame`` is what follows ``ROWS BETWEEN``."""
    clauses = {
        "PARTITION BY": ", ".join(partition_by),
        "ORDER BY": order_by,
        "ROWS BETWEEN": frame,
    }
    return (
        "OVER ("
        + " ".join(f"{keyword} {sql}" for keyword, sql in clauses.items() if sql)
        + ")"
    )


def time_block(time_col: str, step_seconds: int = STEP_SECONDS) -> str:
    """Return the block expression for rows that are about one step apart in time."""
    return (
        f"unix_micros({time_col}) div {BLOCK_STEPS * step_seconds * MICROS_PER_SECOND}"
    )


def step_block() -> str:
    """Return the block expression for the rows of a numbered series, or any subset of them."""
    return f"step_no div {BLOCK_STEPS}"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_expr: str,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add each named expression's inclusive running total as ``<name>`` and per-key total as ``<name>_total``.

    ``order_by`` must be unique within a key, ``block_expr`` must be non-decreasing in that order, and
    no value may be null.
    """
    block_keys = [*keys, "_block"]
    blocked = df.selectExpr(
        "*",
        f"{block_expr} AS _block",
        *(f"{sql} AS _{name}" for name, sql in value_exprs.items()),
    )
    preceding_window = over(keys, "_block", "UNBOUNDED PRECEDING AND 1 PRECEDING")
    full_window = over(keys, "_block", "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
    offsets = summarize(
        blocked, block_keys, **{f"_{name}": f"sum(_{name})" for name in value_exprs}
    ).selectExpr(
        *block_keys,
        *(
            f"coalesce(sum(_{name}) {preceding_window}, 0) AS _{name}_before"
            for name in value_exprs
        ),
        *(f"sum(_{name}) {full_window} AS {name}_total" for name in value_exprs),
    )
    running_window = over(block_keys, order_by, "UNBOUNDED PRECEDING AND CURRENT ROW")
    in_block_totals = blocked.selectExpr(
        "*",
        *(f"sum(_{name}) {running_window} AS _{name}_local" for name in value_exprs),
    )
    # An inner join would push a null check on the block down to the scan, and evaluate it twice.
    return in_block_totals.join(offsets, block_keys, "left").selectExpr(
        *df.columns,
        *(f"_{name}_before + _{name}_local AS {name}" for name in value_exprs),
        *(f"{name}_total" for name in value_exprs),
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, block_expr: str
) -> DataFrame:
    """Return a numbered series with ``step_no`` and ``n_steps``, replacing any existing numbering."""
    passthrough_cols = [
        name for name in df.columns if name not in ("step_no", "n_steps")
    ]
    numbered = with_running_totals(df, keys, order_by, block_expr, {"ordinal": "1"})
    return numbered.selectExpr(
        *passthrough_cols, "ordinal - 1 AS step_no", "ordinal_total AS n_steps"
    )


def take_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per key, numbered from 1 in ``row_no``.

    Spark also applies limits of up to 1000 before the shuffle, so large groups are pruned early.
    """
    return df.selectExpr("*", f"row_number() {over(keys, order_by)} AS row_no").filter(
        f"row_no <= {limit}"
    )


def slice_series(series: DataFrame, start: int, stop: int) -> DataFrame:
    """Keep the steps of a numbered series from ``start`` up to but excluding ``stop``."""
    return series.filter(f"step_no >= {start} AND step_no < {stop}")


def assign_overlapping_blocks(
    series: DataFrame,
    lookback: int | str = 0,
    lookahead: int = 0,
    block_steps: int | None = None,
) -> DataFrame:
    """Assign each row of a numbered series a ``block``, replicating rows that neighbouring blocks need.

    Every block also receives the ``lookback`` steps preceding it and the ``lookahead`` steps following it.
    """
    block_size = block_steps or BLOCK_STEPS
    first_block = f"greatest(step_no - {lookahead}, 0) div {block_size}"
    last_block = f"least(step_no + {lookback}, n_steps - 1) div {block_size}"
    return series.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
