"""Input tables in a data folder, each stored as ``<name>.parquet`` with a declared schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rigsight.functions.numbers import finite_or_null
from rigsight.schema import RUN_FIELDS

SCHEMAS = {
    "sensor_readings": "rig_id bigint, file_path string, received_at timestamp, "
    + ", ".join(f"{field} double" for field in RUN_FIELDS),
    "log_lines": "rig_id bigint, file_path string, line_no bigint, line_text string",
    "series_points": "series_id string, ts timestamp, measurement double",
    "forecast_log": "rig_id bigint, sensor_id string, model_name string, step_ts timestamp, "
    "y double, yhat double",
    "panel_forecasts": "rig_id bigint, step_ts timestamp, y array<float>, yhat array<float>",
    "network_weights": "tensor_name string, row_no bigint, col_no bigint, weight double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null, the only value the operators treat as missing."""
    numeric_cols = set(columns)
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if name in numeric_cols else name
            for name in df.columns
        )
    )
