"""Test that live table results are independent of micro-batch boundaries and stream restarts."""

import math

import pyarrow.parquet as pq
import pytest
from rigsight.plans import live
from rigsight.plans.inputs import prepare_readings
from rigsight.schema import SENSOR_COLUMNS
from rigsight.sources.tables import SCHEMAS
from rigsight.streaming.monitors import LiveForecastErrors, LiveHighHeaterCo
from rigsight.streaming.replay import files_per_batch
from rigsight.streaming.steps import LiveAlerts, LiveFeatures, LiveSteps
from tests import fleets
from tests.fleets import make_reading

RUN_FILE_JOBS = (live.stream_ingest_run_files, live.stream_live_forecasting)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes a new input file, restarts the live table and returns its rows once caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(table_type, rows: list, source: str = "sensor_readings"):
        pq.write_table(
            fleets.to_arrow(source, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        stream_df = spark.readStream.schema(SCHEMAS[source]).parquet(str(landing_dir))
        stream_df = (
            prepare_readings(stream_df) if source == "sensor_readings" else stream_df
        )
        return table_type(spark, str(tmp_path / "table")).catch_up(stream_df)

    return write_and_process


def test_late_reading_updates_step_aggregates(deliver):
    deliver(LiveSteps, [make_reading(r1=1.0), make_reading(time_s=1e8)])
    steps_df = deliver(
        LiveSteps,
        [make_reading(time_s=299.0, r1=4.0), make_reading(time_s=5.0, r1=None)],
    )
    assert [(row.n_readings, row.r1) for row in steps_df.orderBy("t5").collect()] == [
        (3, 2.5),
        (1, 1.0),
    ]


def test_alerts_are_retracted_and_raised_again(deliver):
    def ingest_and_get_alerts(**values) -> list[str]:
        return sorted(
            row.alert for row in deliver(LiveAlerts, [make_reading(**values)]).collect()
        )

    null_sensors = dict.fromkeys(SENSOR_COLUMNS)
    assert ingest_and_get_alerts(humidity_rh=120.0, co_ppm=-50.0, **null_sensors) == [
        "co",
        "humidity",
        "outage",
    ]
    assert ingest_and_get_alerts(humidity_rh=20.0) == ["co"]
    assert ingest_and_get_alerts(humidity_rh=900.0, co_ppm=100.0, r2=-2.0) == [
        "humidity",
        "resistance",
    ]


def test_new_max_voltage_excludes_earlier_readings(deliver):
    def ingest_and_get_summary(heater_v: float | None, co_ppm: float) -> list[tuple]:
        return list(
            map(
                tuple,
                deliver(
                    LiveHighHeaterCo, [make_reading(heater_v=heater_v, co_ppm=co_ppm)]
                ).collect(),
            )
        )

    assert ingest_and_get_summary(None, 9.0) == [(None, 0, None)]
    assert ingest_and_get_summary(0.5, 1.0) == [(0.5, 1, 1.0)]
    assert ingest_and_get_summary(0.75, 2.0) == [(0.75, 2, 3.0)]
    assert ingest_and_get_summary(1.0, 4.0) == [(1.0, 2, 6.0)]


def test_late_step_shifts_lag_features(deliver):
    def ingest_and_get_features(rig_id: int, steps) -> list[tuple]:
        features_df = deliver(
            LiveFeatures,
            [
                make_reading(rig_id, time_s=300.0 * step, r1=float(step))
                for step in steps
            ],
        )
        sensor_df = features_df.filter("rig_id = 1 AND sensor_id = 'R1'").select(
            "res_mean", "res_lag1", "res_lag2", "res_lag12"
        )
        return list(map(tuple, sensor_df.collect()))

    assert ingest_and_get_features(1, range(0, 40, 2)) == [(38, 36, 34, 14)]
    assert ingest_and_get_features(2, [99]) == [(38, 36, 34, 14)]
    assert ingest_and_get_features(1, [1, 37]) == [(38, 37, 36, 16)]


def test_deduplicates_late_redelivered_forecast(deliver):
    old = (1, "R1", "lr", fleets.START, 2.0, 3.0)
    new = (1, "R1", "lr", fleets.START + 10**6 * fleets.STEP, 2.0, 5.0)
    deliver(LiveForecastErrors, [old, new], "forecast_log")
    assert [
        (row.n, row.mae)
        for row in deliver(LiveForecastErrors, [old], "forecast_log").collect()
    ] == [(2, 2.0)]


def test_incremental_runs_process_each_file_once(spark, tmp_path):
    data_dir = tmp_path / "fleet 100% (a+b)"
    (data_dir / "sensor_readings.parquet").mkdir(parents=True)
    for run_numbers in ([0], [1, 2]):
        for run_number in run_numbers:
            readings = fleets.to_arrow(
                "sensor_readings", fleets.make_run(1, run_number, 5)
            )
            pq.write_table(
                readings, data_dir / "sensor_readings.parquet" / f"{run_number}.parquet"
            )
        stats_df = live.stream_sensor_stats(spark, str(data_dir), tmp_path / "output")
        assert {row.n for row in stats_df.collect()} == {5 * (run_numbers[-1] + 1)}


@pytest.mark.parametrize("n_files", [3, 4, 5, 24, 25, 10**6])
def test_backlog_is_split_into_multiple_micro_batches(n_files):
    assert math.ceil(n_files / files_per_batch(n_files)) >= 3


def test_run_file_ingestion_is_idempotent(spark, small_fleet, tmp_path):
    counts = [
        live.stream_ingest_run_files(spark, small_fleet, tmp_path).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0


def test_streaming_jobs_work_with_only_run_files(spark, tmp_path):
    readings = [
        make_reading(time_s=0.0, r1=1.0),
        make_reading(time_s=10.0, r1=3.0, co_ppm=2.0),
        make_reading(time_s=300.0, r1=8.0),
    ]
    fleets.write_run_file(
        tmp_path / "runs" / "rig-4" / fleets.make_run_filename(), readings
    )
    data_dir = str(tmp_path)
    assert sorted(
        live.stream_resample(spark, data_dir).select("rig_id", "r1").collect()
    ) == [(4, 2.0), (4, 8.0)]
    assert live.stream_high_heater_co(spark, data_dir).collect() == [(0.875, 3, 26.0)]
    assert [
        row[:3] for row in live.stream_condition_share(spark, data_dir).collect()
    ] == [(4, 3, 2)]


def test_starting_stream_preserves_session_conf(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(LiveSteps, [make_reading()])
    assert spark.conf.getAll == original_conf
