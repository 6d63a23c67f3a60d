"""Streaming versions of the running statistics, published after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from rigsight.functions.sensors import high_co_in_dry_air
from rigsight.operators.evaluation import filter_finite_forecasts, score_forecasts
from rigsight.operators.exposure import co_by_voltage, high_heater_co, share_meeting
from rigsight.operators.log_text import extract_fields
from rigsight.operators.profile import resistance_moments
from rigsight.schema import RIG_KEY, RIG_SENSOR_KEY
from rigsight.sources.keyed_table import KeyedTable
from rigsight.streaming.live_table import UpsertTable


class LiveSensorStats(UpsertTable):
    """The mean and variance of every physical sensor's resistance, from a stream of readings."""

    schema = (
        "rig_id bigint, sensor_id string, n bigint, mean_res double, var_res double"
    )
    keys = RIG_SENSOR_KEY

    def _changes(self, stream: DataFrame) -> DataFrame:
        return resistance_moments(stream, RIG_KEY)


class LiveHighHeaterCo(UpsertTable):
    """Total CO at high heater voltage, from a stream of readings.

    A new maximum voltage changes the threshold for all earlier readings, so totals are stored per
    voltage and the single-row result is recomputed from them after each micro-batch.
    """

    schema = (
        "heater_v double, n_rows bigint, co_count bigint, co_sum double, co_max double"
    )
    keys = ("heater_v",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        result_schema = (
            "scope string, max_heater_v double, n_rows bigint, total_co_ppm double"
        )
        self._answer = KeyedTable(spark, f"{folder}/answer", result_schema, ["scope"])

    def read(self) -> DataFrame:
        result_df = (
            self._answer.read()
            if self._answer.next_revision()
            else high_heater_co(self._rows.read())
        )
        return result_df.select("max_heater_v", "n_rows", "total_co_ppm")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return co_by_voltage(stream.filter("heater_v IS NOT NULL"))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.upsert(batch_df, batch_id)
        self._answer.upsert(
            high_heater_co(self._rows.read()).selectExpr("'fleet' AS scope", "*"),
            batch_id,
        )


class LiveConditionShare(UpsertTable):
    """The percentage of each rig's samples with high CO in dry air, from a stream of log lines."""

    schema = (
        "rig_id bigint, total_rows bigint, condition_count bigint, percentage double"
    )
    keys = RIG_KEY

    def _changes(self, stream: DataFrame) -> DataFrame:
        return share_meeting(
            extract_fields(stream, ["co_ppm", "humidity_rh"]),
            high_co_in_dry_air(),
            RIG_KEY,
        )


class LiveForecastErrors(UpsertTable):
    """Running error metrics for deployed models, from a stream of their logs. Forecasts are deduplicated."""

    schema = "sensor_id string, model_name string, n bigint, last_step_ts timestamp, mae double, mape double, rmse double"
    keys = ("sensor_id", "model_name")

    def _changes(self, stream: DataFrame) -> DataFrame:
        forecasts_df = filter_finite_forecasts(stream).dropDuplicates(
            ["rig_id", "sensor_id", "model_name", "step_ts"]
        )
        return score_forecasts(
            forecasts_df, self.keys, last_step_ts="max(step_ts)"
        ).drop("r2")
