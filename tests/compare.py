"""Running plain SQL over a data folder, and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def to_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Return the rows with times as naive UTC."""
    if isinstance(table, pd.DataFrame):
        return table
    if isinstance(table, DataFrame):
        table = table.toArrow()
        # Pandas can't tell NaN from null, so make sure here that results use only null.
        assert not any(
            pc.any(pc.is_nan(column)).as_py()
            for column in table
            if pa.types.is_floating(column.type)
        )
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names).to_pandas()


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return to_pandas(pa.table(connection.sql(sql)))


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    lists = [
        name
        for name in actual
        if any(isinstance(cell, np.ndarray) for cell in actual[name].head(1))
    ]
    numbers = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    exact = [name for name in actual if name not in lists + numbers]
    actual, expected = (
        table.sort_values(exact + numbers, ignore_index=True)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual[exact], expected[exact], check_dtype=False, check_exact=True
    )
    for name in lists:
        assert actual[name].map(len).tolist() == expected[name].map(len).tolist(), name
    for name in numbers + lists:
        flatten = np.concatenate if name in lists else np.asarray
        got, wanted = (
            flatten(table[name].to_numpy()).astype(float)
            for table in (actual, expected)
        )
        np.testing.assert_allclose(got, wanted, rtol=rtol, atol=atol, err_msg=name)
