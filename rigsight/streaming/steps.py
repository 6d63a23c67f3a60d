"""Live tables of readings and their 5-minute steps. All consume a stream of timestamped readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rigsight.functions.rowwise import array_of
from rigsight.operators.datasets import FEATURES, LAGS, get_latest_features
from rigsight.operators.groups import summarize
from rigsight.operators.ordering import take_first_rows
from rigsight.operators.quality import AUDIT_RULES
from rigsight.operators.timeline import (
    STEP_TOTALS,
    STEP_TOTALS_SCHEMA,
    merge_step_totals,
    resample,
    compute_step_totals,
    totals_to_means,
)
from rigsight.schema import (
    READING_COLUMNS,
    RIG_KEY,
    RIG_SENSOR_KEY,
    RUN_FIELDS,
    SENSOR_COLUMNS,
    STEP_MEANS,
)
from rigsight.sources.keyed_table import KeyedTable
from rigsight.streaming.live_table import LiveTable, UpsertTable
from rigsight.workspace import materialize

# Per-step condition for each alert. Here, ``res_mean`` is the step's minimum resistance across sensors.
_ALERT_RULES = {
    "humidity": f"{AUDIT_RULES['rh_low']} OR {AUDIT_RULES['rh_high']}",
    "co": AUDIT_RULES["co_low"],
    "heater": f"{AUDIT_RULES['heater_low']} OR {AUDIT_RULES['heater_high']}",
    "resistance": AUDIT_RULES["res_low"],
    "outage": "res_mean IS NULL",
}


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in columns)


class LiveReadings(LiveTable):
    """An append-only table of readings with exactly-once semantics."""

    schema = f"rig_id bigint, file_path string, start_ts timestamp, timestamp_raw timestamp, {_double_columns_ddl(RUN_FIELDS)}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            stream.selectExpr(*READING_COLUMNS)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/rows")
        )


class LiveSteps(UpsertTable):
    """The 5-minute means for each rig. A late reading updates its step, regardless of age."""

    schema = f"rig_id bigint, t5 timestamp, n_readings bigint, {_double_columns_ddl(STEP_MEANS)}"
    keys = ("rig_id", "t5")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return resample(stream)


class LiveAlerts(UpsertTable):
    """Alerts for steps that fail the audit's range checks or have no sensor values. Late readings can clear them."""

    schema = "rig_id bigint, t5 timestamp, alert string"
    keys = ("rig_id", "t5", "alert")

    def _changes(self, stream: DataFrame) -> DataFrame:
        steps_df = resample(stream).selectExpr(
            "*", f"least({', '.join(SENSOR_COLUMNS)}) AS res_mean"
        )
        alerts_expr = array_of(
            f"if({condition}, '{name}', NULL)"
            for name, condition in _ALERT_RULES.items()
        )
        return steps_df.selectExpr(
            "rig_id", "t5", f"array_compact({alerts_expr}) AS holding"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        step_keys = ["rig_id", "t5"]
        batch_df = materialize(batch_df)
        existing_alerts_df = self._rows.read(before=batch_id).join(
            batch_df, step_keys, "left_semi"
        )
        existing_by_step_df = summarize(
            existing_alerts_df, step_keys, listed="collect_list(alert)"
        )
        alerts_df = batch_df.join(existing_by_step_df, step_keys, "left").selectExpr(
            "*", "explode(array_union(holding, coalesce(listed, array()))) AS alert"
        )
        self._rows.upsert(
            alerts_df, batch_id, withdrawn="NOT array_contains(holding, alert)"
        )


class LiveFeatures(UpsertTable):
    """Each sensor's forecasting features at its rig's latest step.

    Steps are never deleted, so a step evicted from a rig's latest 13 can never re-enter that window.
    The state for each rig is therefore limited to the sums and counts of those 13 steps.
    """

    schema = f"rig_id bigint, sensor_id string, t5 timestamp, {_double_columns_ddl(FEATURES)}"
    keys = RIG_SENSOR_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_schema = (
            f"rig_id bigint, steps array<struct<t5 timestamp, {STEP_TOTALS_SCHEMA}>>"
        )
        self._recent = KeyedTable(
            spark, f"{folder}/recent_steps", state_schema, RIG_KEY
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(self._latest(compute_step_totals(batch_df)))
        state_df = self._recent.read(before=batch_id).join(
            incoming_df, "rig_id", "left_semi"
        )
        steps_df = merge_step_totals(
            incoming_df.unionByName(
                state_df.selectExpr("rig_id", "inline(steps)")
            ).repartition("rig_id")
        )
        sorted_steps_expr = (
            f"sort_array(collect_list(struct(t5, {', '.join(STEP_TOTALS)})), false)"
        )
        recent_df = self._recent.upsert(
            summarize(self._latest(steps_df), RIG_KEY, steps=sorted_steps_expr),
            batch_id,
        )
        self._rows.upsert(
            get_latest_features(
                totals_to_means(recent_df.selectExpr("rig_id", "inline(steps)"))
            ),
            batch_id,
        )

    @staticmethod
    def _latest(steps_df: DataFrame) -> DataFrame:
        return take_first_rows(steps_df, RIG_KEY, "t5 DESC", max(LAGS) + 1).drop(
            "row_no"
        )
