"""Resampling raw readings into steps, and normalizing steps onto a gap-free timeline.

A *step* is a time bin, starting at ``t5``, that contains at least one reading from a rig. Steps stay in
wide format (one column per sensor) for as long as possible, so shuffles move a fourteenth of the rows.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rigsight.functions.times import (
    bin_start,
    add_seconds,
    reading_time,
    extract_run_stamp,
    run_stamp_to_timestamp,
)
from rigsight.operators.groups import summarize
from rigsight.operators.neighbours import lag, with_window_columns
from rigsight.operators.ordering import number_rows, time_block
from rigsight.schema import MEASURES, RIG_KEY, STEP_MEANS, STEP_SECONDS, TIMELINE_ANCHOR
from rigsight.workspace import materialize

# A step's additive partial aggregates, which yield the same means however its readings were batched.
STEP_TOTALS = (
    {"n_readings": "bigint"}
    | {f"{measure}_sum": "double" for measure in MEASURES}
    | {f"{measure}_count": "bigint" for measure in MEASURES}
)
STEP_TOTALS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STEP_TOTALS.items())


def with_run_start(df: DataFrame) -> DataFrame:
    """Add ``start_ts``, parsed from the yyyyMMdd_HHmmss timestamp in ``file_path``."""
    with_stamp = df.selectExpr("*", f"{extract_run_stamp('file_path')} AS _stamp")
    return with_stamp.selectExpr(
        "* EXCEPT (_stamp)", f"{run_stamp_to_timestamp('_stamp')} AS start_ts"
    )


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add the run's ``start_ts`` and the reading's event time, ``timestamp_raw``."""
    return with_run_start(readings).selectExpr(
        "*", f"{reading_time('start_ts', 'time_s')} AS timestamp_raw"
    )


def _aggregate_by_step(
    readings: DataFrame,
    keys: Sequence[str],
    step_seconds: int,
    aggregates: dict[str, str],
) -> DataFrame:
    binned = readings.selectExpr(
        "*", f"{bin_start('timestamp_raw', step_seconds)} AS t5"
    )
    # Drop null timestamps after aggregating. Filtering the input rows would parse every path twice.
    return summarize(
        binned, [*keys, "t5"], n_readings="count(t5)", **aggregates
    ).filter("n_readings > 0")


def resample(
    readings: DataFrame, keys: Sequence[str] = RIG_KEY, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Average timestamped readings, batch or streaming, into steps. Empty bins are omitted."""
    mean_exprs = {
        mean_col: f"avg({measure})" for mean_col, measure in zip(STEP_MEANS, MEASURES)
    }
    return _aggregate_by_step(readings, keys, step_seconds, mean_exprs)


def compute_step_totals(
    readings: DataFrame, keys: Sequence[str] = RIG_KEY
) -> DataFrame:
    """Aggregate timestamped readings into per-step sums and counts."""
    total_exprs = {
        f"{measure}_{agg_func}": f"{agg_func}({measure})"
        for agg_func in ("sum", "count")
        for measure in MEASURES
    }
    return _aggregate_by_step(readings, keys, STEP_SECONDS, total_exprs)


def merge_step_totals(totals: DataFrame, keys: Sequence[str] = RIG_KEY) -> DataFrame:
    """Merge partial aggregates into one row per step. All columns but the keys and ``t5`` are summed."""
    step_keys = [*keys, "t5"]
    return summarize(
        totals,
        step_keys,
        **{name: f"sum({name})" for name in totals.columns if name not in step_keys},
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace each step's sums and counts with the corresponding means."""
    passthrough_cols = [name for name in totals.columns if name not in STEP_TOTALS]
    mean_exprs = (
        f"try_divide({measure}_sum, {measure}_count) AS {mean_col}"
        for mean_col, measure in zip(STEP_MEANS, MEASURES)
    )
    return totals.selectExpr(*passthrough_cols, "n_readings", *mean_exprs)


def normalized_time(
    step_no: str, anchor: datetime = TIMELINE_ANCHOR, step_seconds: int = STEP_SECONDS
) -> str:
    """Return the expression for a step's timestamp on the gap-free timeline."""
    return (
        f"timestamp_seconds({int(anchor.timestamp())}L + {step_seconds}L * ({step_no}))"
    )


def normalize_timeline(
    steps: DataFrame,
    keys: Sequence[str] = RIG_KEY,
    anchor: datetime = TIMELINE_ANCHOR,
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Number the steps and add ``timestamp_norm``, which spaces them evenly without gaps.

    Numbering scans the steps twice, so they are materialized first. Drop unused columns beforehand.
    """
    numbered = number_rows(
        materialize(steps), keys, "t5", time_block("t5", step_seconds)
    )
    return numbered.selectExpr(
        "*", f"{normalized_time('step_no', anchor, step_seconds)} AS timestamp_norm"
    )


def find_pauses(
    panel: DataFrame, keys: Sequence[str] = RIG_KEY, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Return the event-time gaps between consecutive steps of a normalized timeline."""
    lagged = with_window_columns(
        panel, keys, {"pause_start": lag(add_seconds("t5", step_seconds))}
    )
    return lagged.filter("pause_start < t5").selectExpr(
        *keys,
        "pause_start",
        "t5 AS pause_end",
        f"(unix_seconds(t5) - unix_seconds(pause_start)) div {step_seconds} AS missing_bins",
        "timestamp_norm AS resumed_norm",
    )


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    mean_cols: Mapping[str, str],
    window_seconds: int,
    offset_seconds: int = 0,
) -> DataFrame:
    """Average steps over longer tumbling windows. ``mean_cols`` maps output names to the columns averaged."""
    binned = df.selectExpr(
        "*", f"{bin_start(time_col, window_seconds, offset_seconds)} AS t_start"
    )
    mean_exprs = {name: f"avg({column})" for name, column in mean_cols.items()}
    return summarize(
        binned, [*keys, "t_start"], n_steps="count(*)", **mean_exprs
    ).selectExpr(
        *keys,
        "t_start",
        f"{add_seconds('t_start', window_seconds)} AS t_end",
        "n_steps",
        *mean_cols,
    )


def catalog_runs(readings: DataFrame) -> DataFrame:
    """Summarize each run file: its start timestamp, time range, row counts and number of uploads."""
    run_keys = ["rig_id", "file_path"]
    uploads = summarize(
        readings,
        [*run_keys, "received_at"],
        start_ts="min(start_ts)",
        first_ts="min(timestamp_raw)",
        last_ts="max(timestamp_raw)",
        n_rows="count(*)",
        n_untimed="count_if(timestamp_raw IS NULL)",
    )
    return summarize(
        uploads,
        run_keys,
        start_ts="min(start_ts)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        n_rows="sum(n_rows)",
        n_untimed="sum(n_untimed)",
        n_uploads="count(*)",
    )
