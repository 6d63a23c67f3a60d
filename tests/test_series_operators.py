"""Test that blockwise operators match pandas on the full series, regardless of block boundaries."""

import numpy as np
import pandas as pd
import pytest

from rigsight.operators.datasets import (
    chronological_split,
    build_supervised_from_series,
    build_supervised_from_panel,
)
from rigsight.operators.gaps import interpolate, align_to_grid
from rigsight.operators.neighbours import (
    difference,
    lag,
    lead,
    rolling_mean,
    with_window_columns,
)
from rigsight.operators.ordering import number_rows, slice_series
from rigsight.operators.reshape import select_sensors, sensor_columns, to_long
from rigsight.operators.timeline import downsample
from rigsight.plans.inputs import load_panel, load_materialized_panel
from rigsight.schema import RIG_KEY, RIG_SENSOR_KEY
from tests import fleets
from tests.compare import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    pdfs = []
    for key, n in {"hot": 400, "one": 1, "one block": 7, "few": 15}.items():
        values = np.where(rng.random(n) < 0.3, np.nan, rng.normal(size=n))
        values[100:140] = values[-9:] = np.nan
        positions = np.sort(rng.choice(np.arange(-2000, 2000), n, replace=False))
        pdfs.append(
            pd.DataFrame(
                {
                    "key": key,
                    "place": positions,
                    "x": values,
                    "step_no": range(n),
                    "n_steps": n,
                }
            )
        )
    return pd.concat(pdfs, ignore_index=True)


@pytest.fixture
def series(spark, table):
    return spark.createDataFrame(table.sample(frac=1, random_state=0)).replace(
        float("nan"), None
    )


@pytest.fixture
def one_rig(tmp_path) -> str:
    return fleets.write_readings(tmp_path, fleets.make_run(1, 0, 103))


def test_rows_are_numbered_in_order_per_key(series, table):
    assert_same_rows(
        number_rows(
            series.select("key", "place", "x"), ["key"], "place", "place div 50"
        ),
        table,
    )


def test_window_columns_match_pandas(series, table):
    columns = {
        "back": lag("x", 12),
        "ahead": lead("x", 9),
        "change": difference("x"),
        "mean": rolling_mean("x", 10, 6),
    }
    grouped = table.groupby("key")["x"]
    means = grouped.transform(lambda values: values.rolling(10, min_periods=6).mean())
    expected = table.assign(
        back=grouped.shift(12),
        ahead=grouped.shift(-9),
        change=grouped.diff(),
        mean=means,
    )
    assert_same_rows(with_window_columns(series, ["key"], columns), expected)


def test_interpolation_across_empty_blocks(series, table):
    expected = table.assign(
        filled=table.groupby("key")["x"].transform(pd.Series.interpolate)
    )
    assert_same_rows(interpolate(series, ["key"], "x"), expected)


def test_slice_is_half_open(series, table):
    assert_same_rows(slice_series(series, 5, 9), table[table["step_no"].between(5, 8)])


def test_off_grid_points_are_dropped_but_set_grid_bounds(spark):
    rows = [
        ("a", fleets.START + fleets.STEP * steps, 1.0) for steps in (0, 1.4, 3, 4.9)
    ]
    grid_df = align_to_grid(
        spark.createDataFrame(rows, "key string, ts timestamp, x double"),
        ["key"],
        "ts",
        "x",
    )
    assert [row.n_points for row in grid_df.orderBy("ts").collect()] == [1, 0, 0, 1, 0]


def test_split_points_use_double_arithmetic(spark):
    split_pdf = to_pandas(
        chronological_split(spark.range(90), [], "id", "id div 8")
    ).sort_values("id")
    assert split_pdf["split"].tolist() == ["train"] * 62 + ["val"] * 19 + ["test"] * 9
    assert split_pdf["step_no"].tolist() == [*range(62), *range(19), *range(9)]


def test_wide_and_long_formats_produce_same_supervised_dataset(spark, one_rig):
    panel_df = load_materialized_panel(spark, one_rig)
    from_wide_df = build_supervised_from_panel(panel_df)
    assert from_wide_df.count() == 90 * 14
    assert_same_rows(
        build_supervised_from_series(to_long(panel_df), RIG_SENSOR_KEY), from_wide_df
    )


def test_select_sensors(spark):
    wide_df = spark.createDataFrame(
        [(1.0,) * 4], "r10 double, rh_mean double, R2 double, r1 double"
    )
    assert sensor_columns(wide_df) == ["r1", "R2", "r10"]
    assert select_sensors(wide_df, ["R2", "R10"]).columns == ["r10", "rh_mean", "R2"]
    with pytest.raises(ValueError, match="R3"):
        select_sensors(wide_df, ["R3"])


@pytest.mark.parametrize("offset, first_sizes", [(0, [4, 5, 1]), (300, [5, 5])])
def test_downsample_windows_align_to_epoch_unless_offset(
    spark, one_rig, offset, first_sizes
):
    steps_df = load_panel(spark, one_rig).where("step_no < 10")
    windows_df = downsample(
        steps_df, RIG_KEY, "timestamp_norm", {"co": "co_mean"}, 1500, offset
    )
    assert [
        row.n_steps for row in windows_df.orderBy("t_start").collect()
    ] == first_sizes
