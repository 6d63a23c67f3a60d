"""Live table of one-step-ahead forecasts, updated with actual values as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from rigsight.models.linear import LinearModels
from rigsight.operators.datasets import LAGS, TARGET, build_step_features
from rigsight.operators.neighbours import WindowExpression
from rigsight.schema import RIG_KEY, RIG_SENSOR_KEY
from rigsight.sources.series_store import SeriesStore
from rigsight.streaming.live_table import UpsertTable

# A new or updated step changes the previous step's target and the lag features of subsequent steps.
_AFFECTED_STEPS_WINDOW = WindowExpression(
    "max(touched) {framed}", before=max(LAGS), after=1
)

# Recomputing the affected steps also requires the steps that supply their lags and targets.
_CONTEXT_STEPS = _AFFECTED_STEPS_WINDOW.before + _AFFECTED_STEPS_WINDOW.after


class LiveForecasts(UpsertTable):
    """The forecast ``yhat`` for every step with streamed readings, and the next step's actual value ``y``.

    The stream must deliver whole files. A late file updates, inserts or deletes every row that it
    affects. Each micro-batch processes the days around its steps and writes only the affected rows.
    """

    schema = "rig_id bigint, sensor_id string, t5 timestamp, y double, yhat double"
    keys = (*RIG_SENSOR_KEY, "t5")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        series: SeriesStore,
        models: LinearModels,
    ):
        super().__init__(spark, folder)
        self._series, self._models = series, models

    def _changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = self._series.merge(batch_df).selectExpr("*", "true AS touched")
        panel_df = self._series.panel_around(changed_df, _CONTEXT_STEPS).join(
            changed_df, [*RIG_KEY, "t5"], "left"
        )
        affected_df = build_step_features(
            panel_df, affected=_AFFECTED_STEPS_WINDOW
        ).filter("affected AND merge_state != 'kept'")
        forecasts_df = self._models.predict(affected_df.withColumnRenamed(TARGET, "y"))
        self._rows.upsert(forecasts_df, batch_id, withdrawn="yhat IS NULL")
