"""Supervised datasets for one-step-ahead forecasting, with chronological train, validation and test splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from rigsight.functions.numbers import literal
from rigsight.functions.rowwise import all_non_null, array_of
from rigsight.operators.groups import summarize
from rigsight.operators.neighbours import (
    WindowExpression,
    lag,
    lead,
    with_window_columns,
)
from rigsight.operators.ordering import take_first_rows, with_running_totals
from rigsight.operators.reshape import explode_sensor_arrays, sensor_columns
from rigsight.schema import CONTEXT_MEANS, RIG_KEY, SERIES_MEANS
from rigsight.workspace import store

# Lags, in steps, used as features by the per-sensor models.
LAGS = (1, 2, 3, 6, 12)
LAG_COLUMNS = tuple(f"res_lag{steps}" for steps in LAGS)
FEATURES = (*SERIES_MEANS, *LAG_COLUMNS)
TARGET = "y_next"


@dataclass(frozen=True)
class Split:
    """Cutoffs for the training and validation periods, as fractions of a series' rows."""

    train_end: float = 0.7
    val_end: float = 0.9

    def last_rows(self, n_rows: str) -> tuple[str, str]:
        """Return SQL expressions for the one-based last training and validation row numbers out of ``n_rows``."""
        return (
            f"floor({n_rows} * {literal(self.train_end)})",
            f"floor({n_rows} * {literal(self.val_end)})",
        )

    def label(self, row_no: str, n_rows: str) -> str:
        """Return a SQL expression that assigns a row to 'train', 'val' or 'test'."""
        train, val = self.last_rows(n_rows)
        return f"CASE WHEN {row_no} <= {train} THEN 'train' WHEN {row_no} <= {val} THEN 'val' ELSE 'test' END"


def chronological_split(
    df: DataFrame, keys: Sequence[str], order: str, block: str, split: Split = Split()
) -> DataFrame:
    """Add a one-based ``row_no`` per key and a ``split`` label. Each split of a key becomes a numbered series."""
    passthrough_cols = [
        name for name in df.columns if name not in ("step_no", "n_steps")
    ]
    train, val = split.last_rows("row_no_total")
    start = f"CASE split WHEN 'train' THEN 0 WHEN 'val' THEN {train} ELSE {val} END"
    stop = f"CASE split WHEN 'train' THEN {train} WHEN 'val' THEN {val} ELSE row_no_total END"
    return (
        with_running_totals(df, keys, order, block, {"row_no": "1"})
        .selectExpr("*", f"{split.label('row_no', 'row_no_total')} AS split")
        .selectExpr(
            *passthrough_cols,
            "row_no",
            "split",
            f"row_no - 1 - {start} AS step_no",
            f"{stop} - {start} AS n_steps",
        )
    )


def _target_and_lag_columns(
    value_col: str, lags: Sequence[int]
) -> dict[str, WindowExpression]:
    return {TARGET: lead(value_col)} | {
        f"res_lag{steps}": lag(value_col, steps) for steps in lags
    }


def build_supervised_from_panel(
    panel: DataFrame,
    keys: Sequence[str] = RIG_KEY,
    lags: Sequence[int] = LAGS,
    optional_lags: Sequence[int] = (),
    split: Split = Split(),
    by_sensor: bool = False,
) -> DataFrame:
    """Unpivot a wide panel to one row per sensor and step, with the target, lag features and per-sensor split.

    Rows missing the target or a lag are dropped; ``optional_lags`` may be null. Sensor values are packed
    into one array with a validity bitmask, and are exploded only after the last shuffle.
    With ``by_sensor`` the result is materialized once, and each of its partitions holds a single sensor.
    """
    sensor_cols = sensor_columns(panel)
    passthrough_cols = [
        name
        for name in panel.columns
        if name not in (*sensor_cols, "step_no", "n_steps")
    ]
    validity_mask = " | ".join(
        f"if({column} IS NULL, 0L, {1 << i}L)" for i, column in enumerate(sensor_cols)
    )
    packed = panel.selectExpr(
        *passthrough_cols,
        "step_no",
        "n_steps",
        f"{array_of(sensor_cols)} AS res_mean",
        f"{validity_mask} AS present",
    )

    shifts = _target_and_lag_columns("res_mean", [*lags, *optional_lags])
    masks = {
        f"has_{name}": shift
        for name, shift in _target_and_lag_columns("present", lags).items()
    }
    shifted = with_window_columns(packed, keys, shifts | masks, keep_block=True)
    flagged = shifted.selectExpr("*", f"{' & '.join(masks)} AS usable")
    count_exprs = {
        f"{column}_rows": f"bit_get(usable, {i})"
        for i, column in enumerate(sensor_cols)
    }
    numbered = with_running_totals(
        flagged, keys, "step_no", "block", count_exprs
    ).selectExpr(
        "*",
        f"{array_of(count_exprs)} AS row_no",
        f"{array_of(f'{name}_total' for name in count_exprs)} AS n_rows",
    )
    if by_sensor:
        return _store_by_sensor(
            numbered, passthrough_cols, sensor_cols, ["res_mean", *shifts], split
        )
    sensor_ids = array_of(repr(name.upper()) for name in sensor_cols)
    return (
        numbered.selectExpr("*", f"posexplode({sensor_ids}) AS (channel, sensor_id)")
        .filter("bit_get(usable, channel) = 1")
        .selectExpr(
            *passthrough_cols,
            "sensor_id",
            *(f"get({name}, channel) AS {name}" for name in ("res_mean", *shifts)),
            f"{split.label('get(row_no, channel)', 'get(n_rows, channel)')} AS split",
        )
    )


def _store_by_sensor(
    numbered: DataFrame,
    passthrough_cols: Sequence[str],
    sensors: Sequence[str],
    value_cols: Sequence[str],
    split: Split,
) -> DataFrame:
    """Store a wide table with one row per step, then union one column-pruned scan per sensor."""
    select_exprs = []
    for i, sensor in enumerate(sensors):
        label = split.label(f"get(row_no, {i})", f"get(n_rows, {i})")
        select_exprs.append(
            f"if(bit_get(usable, {i}) = 1, {label}, NULL) AS {sensor}_split"
        )
        select_exprs += [f"get({name}, {i}) AS {sensor}_{name}" for name in value_cols]
    wide_df = store(numbered.selectExpr(*passthrough_cols, *select_exprs))
    sensor_dfs = (
        wide_df.filter(f"{sensor}_split IS NOT NULL").selectExpr(
            *passthrough_cols,
            f"'{sensor.upper()}' AS sensor_id",
            *(f"{sensor}_{name} AS {name}" for name in value_cols),
            f"{sensor}_split AS split",
        )
        for sensor in sensors
    )
    return reduce(DataFrame.union, sensor_dfs)


def build_supervised_from_series(
    series: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int] = LAGS,
    split: Split = Split(),
) -> DataFrame:
    """Add the target, lags and split to a numbered, null-free long series. Only rows at either end are dropped."""
    row_no = f"(step_no - {max(lags)} + 1)"
    n_rows = f"(n_steps - {max(lags)} - 1)"
    shifted = with_window_columns(
        series, keys, _target_and_lag_columns("res_mean", lags)
    )
    return shifted.filter(f"{row_no} >= 1 AND {row_no} <= {n_rows}").selectExpr(
        "* EXCEPT (step_no, n_steps)", f"{split.label(row_no, n_rows)} AS split"
    )


def filter_complete_rows(supervised: DataFrame, split: str) -> DataFrame:
    """Return the rows of a split that have no null features."""
    return supervised.filter(f"split = '{split}' AND {all_non_null(FEATURES)}")


def build_step_features(
    panel: DataFrame,
    keys: Sequence[str] = RIG_KEY,
    lags: Sequence[int] = LAGS,
    **extra_cols: WindowExpression,
) -> DataFrame:
    """Return the target, lags and any extra columns for each sensor and step of a wide panel. Nulls are preserved."""
    sensor_cols = sensor_columns(panel)
    shifts = _target_and_lag_columns("res_mean", lags)
    packed = panel.selectExpr("*", f"{array_of(sensor_cols)} AS res_mean").drop(
        *sensor_cols
    )
    shifted = with_window_columns(packed, keys, shifts | extra_cols)
    return explode_sensor_arrays(
        shifted, ["res_mean", *shifts], [name.upper() for name in sensor_cols]
    )


def get_latest_features(
    steps: DataFrame, keys: Sequence[str] = RIG_KEY, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Return each sensor's features at the latest step per key of a wide table. Unavailable lags are null."""
    lag_offsets = {"res_mean": 0} | {f"res_lag{offset}": offset for offset in lags}
    step_struct = f"struct(t5, {', '.join(CONTEXT_MEANS)}, {array_of(sensor_columns(steps))} AS levels)"
    recent = take_first_rows(steps, keys, "t5 DESC", max(lags) + 1)
    packed = summarize(
        recent, keys, steps=f"sort_array(collect_list({step_struct}), false)"
    ).selectExpr(
        *keys,
        *(f"steps[0].{name} AS {name}" for name in ("t5", *CONTEXT_MEANS)),
        *(
            f"get(steps, {offset}).levels AS {name}"
            for name, offset in lag_offsets.items()
        ),
    )
    return explode_sensor_arrays(packed, list(lag_offsets))


def count_splits(
    supervised: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count total rows and rows with no null features per sensor and split. Subtotals are labelled 'all'."""
    group_counts = summarize(
        supervised,
        ["sensor_id", "split"],
        n_rows="count(*)",
        n_usable=f"count_if({all_non_null(features)})",
    )
    rollup_expr = (
        "stack(3, sensor_id, split, 'all', split, 'all', 'all') AS (sensor_id, split)"
    )
    zero_total = supervised.sparkSession.sql("SELECT 'all', 'all', 0L, 0L")
    counts = group_counts.selectExpr(rollup_expr, "n_rows", "n_usable").union(
        zero_total
    )
    return summarize(
        counts, ["sensor_id", "split"], n_rows="sum(n_rows)", n_usable="sum(n_usable)"
    )


def assemble_complete_inputs(panel: DataFrame) -> DataFrame:
    """Drop steps with any null mean, and pack the means into ``inputs``: context first, then sensors."""
    mean_cols = [*CONTEXT_MEANS, *sensor_columns(panel)]
    return (
        panel.filter(all_non_null(mean_cols))
        .selectExpr("*", f"{array_of(mean_cols)} AS inputs")
        .drop(*mean_cols)
    )


def pair_with_next_step(
    panel: DataFrame, keys: Sequence[str] = RIG_KEY, split: Split = Split()
) -> DataFrame:
    """Pair each step's ``inputs`` with the next step's resistances as ``targets``, and split complete pairs."""
    sensor_cols = sensor_columns(panel)
    targets = lead(f"if({all_non_null(sensor_cols)}, {array_of(sensor_cols)}, NULL)")
    paired = with_window_columns(
        panel, keys, {"targets": targets}, keep_block=True
    ).filter("targets IS NOT NULL")
    return chronological_split(
        assemble_complete_inputs(paired), keys, "step_no", "block", split
    ).drop("block")
