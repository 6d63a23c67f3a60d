"""Builders for test input tables. All readings, names and malformed lines are synthetic."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from rigsight.schema import RUN_FIELDS, SENSOR_COLUMNS

START = datetime(2024, 4, 6, 12, tzinfo=timezone.utc)
STEP = timedelta(minutes=5)
HEADER = "Time [s]," + ",".join(RUN_FIELDS[1:])
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
SCHEMAS = {
    "sensor_readings": {"rig_id": _LONG, "file_path": _TEXT, "received_at": _TIME}
    | dict.fromkeys(RUN_FIELDS, _DOUBLE),
    "log_lines": {
        "rig_id": _LONG,
        "file_path": _TEXT,
        "line_no": _LONG,
        "line_text": _TEXT,
    },
    "series_points": {"series_id": _TEXT, "ts": _TIME, "measurement": _DOUBLE},
    "forecast_log": {
        "rig_id": _LONG,
        "sensor_id": _TEXT,
        "model_name": _TEXT,
        "step_ts": _TIME,
    }
    | {"y": _DOUBLE, "yhat": _DOUBLE},
    "panel_forecasts": {"rig_id": _LONG, "step_ts": _TIME}
    | dict.fromkeys(["y", "yhat"], pa.list_(pa.float32())),
    "network_weights": {
        "tensor_name": _TEXT,
        "row_no": _LONG,
        "col_no": _LONG,
        "weight": _DOUBLE,
    },
}


def to_arrow(table_name: str, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def write(folder: Path, tables: dict[str, list]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_readings(folder: Path, rows: list[dict]) -> str:
    return write(folder, {"sensor_readings": rows})


def make_run_filename(steps_after_start: int = 0) -> str:
    return f"{START + steps_after_start * STEP:%Y%m%d_%H%M%S}.csv"


def make_reading(
    rig_id: int = 1,
    file_path: str = make_run_filename(),
    time_s: float | None = 0.0,
    **values,
) -> dict:
    conditions = {
        "co_ppm": 12.0,
        "humidity_rh": 25.0,
        "temp_c": 22.0,
        "flow_ml_min": 240.0,
        "heater_v": 0.875,
    }
    metadata = {
        "rig_id": rig_id,
        "file_path": file_path,
        "received_at": START,
        "time_s": time_s,
    }
    return (
        metadata
        | conditions
        | {name: float(sensor_no) for sensor_no, name in enumerate(SENSOR_COLUMNS, 1)}
        | values
    )


def make_run(
    rig_id: int, first_step: int, n_steps: int, per_step: int = 1
) -> list[dict]:
    """Generate a run with a heater cycle and noise. Values are multiples of 1/256, so their sums are exact."""
    rng = np.random.default_rng([abs(rig_id), first_step])
    rows = []
    for sample in range(n_steps * per_step):
        phase = 2 * math.pi * (first_step + sample / per_step) / 11
        conditions = [10, 35, 22, 240, 0.6 + 0.3 * math.sin(phase)] + rng.normal(
            0, [3, 9, 2, 4, 0.02]
        )
        sensors = 10 * np.arange(1, 15) * (
            1 + 0.3 * np.sin(phase + np.arange(14))
        ) + rng.normal(0, 0.3, 14)
        values = np.round(np.concatenate([conditions, sensors]) * 256) / 256
        rows.append(
            make_reading(
                rig_id,
                make_run_filename(first_step),
                sample * 300 / per_step,
                **dict(zip(RUN_FIELDS[1:], values)),
            )
        )
    return rows


def as_line(row: dict) -> str:
    return ",".join(str(row[field]) for field in RUN_FIELDS)


def write_run_file(path: Path, rows: list[dict], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line + line_end for line in [HEADER, *map(as_line, rows)]), newline=""
    )


def make_log_lines(rig_id: int, file_path: str, lines: list[str]) -> list[tuple]:
    return [(rig_id, file_path, line_no, text) for line_no, text in enumerate(lines, 1)]


def make_series_points(series_id: str, values, start: datetime = START) -> list[tuple]:
    return [
        (series_id, start + step * STEP, value) for step, value in enumerate(values)
    ]


def _make_edge_case_readings(rng: np.random.Generator) -> list[dict]:
    long_runs = (
        make_run(1, 0, 900)
        + make_run(1, 880, 300, per_step=2)
        + make_run(1, 50_000, 450)
    )
    for i in rng.choice(len(long_runs), 40, replace=False):
        long_runs[i] |= {str(rng.choice(RUN_FIELDS)): MISSING_VALUES[i % 4]}
    out_of_range = [{"humidity_rh": -1.0}, {"humidity_rh": 100.5, "co_ppm": -2.0}]
    out_of_range += [{"heater_v": 0.0}, {"heater_v": 1.25}]
    out_of_range += [
        {"temp_c": 81.0},
        {"flow_ml_min": 0.0},
        {"r3": 0.0, "r4": -5.0},
        {"r10": 9e5},
        {"heater_v": 1.2},
    ]
    for i, overrides in enumerate(out_of_range):
        long_runs[100 + 3 * i] |= overrides

    null_sensors = dict.fromkeys(SENSOR_COLUMNS)
    run_with_nulls = [row | {"r5": None, "r6": 7.0} for row in make_run(2, 0, 330)]
    for i in [0, 1, 2, *range(40, 70), 328, 329]:
        run_with_nulls[i] |= null_sensors
    constant_run = [make_reading(3, time_s=300.0 * step) for step in range(300)]
    short_runs = (
        make_run(-4, 0, 14)
        + make_run(5, 0, 16)
        + make_run(6, 0, 23)
        + [make_reading(7, **dict.fromkeys(RUN_FIELDS[1:]))]
    )

    paths = [
        "untitled.csv",
        "20240230_000000.csv",
        "20240101_240000.csv",
        "20241301_000000 20240101_000000.csv",
    ]
    invalid_time_rows = [make_reading(8, path) for path in paths] + [
        make_reading(8, time_s=offset) for offset in (*MISSING_VALUES, 1e300, -2e9)
    ]
    paths = [
        "a_b/Prüfung 測定_" + make_run_filename(),
        "9" + make_run_filename(3),
        "old disk/" * 70 + make_run_filename(5),
        "19691231_235959.csv",
    ]
    unusual_path_rows = [
        make_reading(9, path, offset)
        for path in paths
        for offset in (-0.0005, 1.0, 299.9999)
    ]
    late_duplicates = [
        row | {"received_at": START + 9000 * STEP} for row in long_runs[300:320]
    ]
    return (
        long_runs
        + run_with_nulls
        + constant_run
        + short_runs
        + invalid_time_rows
        + unusual_path_rows
        + late_duplicates
    )


def _make_edge_case_log_lines() -> list[tuple]:
    valid_lines = [as_line(row) for row in make_run(1, 1170, 20)]
    fields = valid_lines[0].split(",")
    raw_values = [
        "NaN",
        "Inf",
        "1d",
        "0x1p3",
        "1e999",
        "41 %",
        "",
        " 12.5 ",
        "+.5e2",
        "5.",
    ]
    raw_values += ["1_0", '"11', "\t11", "１２", "1e"]
    edge_case_lines = [
        ",".join([fields[0], raw_value, *fields[2:]]) for raw_value in raw_values
    ]
    voltages = [
        "0.205",
        "0.215",
        "0.125",
        "0.005",
        "0.004",
        "-0.004",
        "-0.375",
        "0",
        "1234567.891",
        "1e22",
    ]
    edge_case_lines += [",".join([*fields[:5], voltage]) for voltage in voltages]
    edge_case_lines += [
        "",
        "   ",
        "," * 19,
        valid_lines[1] + ",",
        valid_lines[1] * 3000,
        valid_lines[1].replace(",", ";"),
    ]
    edge_case_lines += [
        "# pump restarted",
        HEADER,
        "Timeout on channel 3",
        " " + HEADER,
        "1,20,10",
        valid_lines[2],
        valid_lines[2],
    ]
    unsafe_paths = [
        "../" + make_run_filename(),
        "_hidden/." + make_run_filename(),
        "a:b/[x]*%20+ü/" + "y" * 600 + make_run_filename(),
        "no stamp",
    ]
    return (
        make_log_lines(
            1, make_run_filename(1170), [HEADER, *valid_lines, *edge_case_lines]
        )
        + make_log_lines(2, make_run_filename(1170), ["", "  ", *valid_lines[:3]])
        + make_log_lines(2, make_run_filename(1), [HEADER.lower(), *valid_lines[:3]])
        + make_log_lines(10, make_run_filename(), [HEADER])
        + make_log_lines(10, make_run_filename(1), [""])
        + [
            row
            for path in unsafe_paths
            for row in make_log_lines(11, path, [HEADER, *valid_lines[:2]])
        ]
    )


def _make_edge_case_points(rng: np.random.Generator) -> list[tuple]:
    steps = np.arange(420)
    wave = (
        1e4
        + 0.01 * steps
        + 3 * np.sin(2 * np.pi * steps / 11)
        + rng.normal(0, 0.2, len(steps))
    )
    wave[[50, 200, 333]] += 40
    random_walk = [None, math.nan, *rng.normal(size=200).cumsum(), math.inf]
    walk_points = make_series_points(
        "Walk ", random_walk, START + timedelta(seconds=7.5)
    )
    irregular_points = [
        ("Walk ", None, 1.0),
        ("Walk ", START + 210.5 * STEP, 2.0),
        walk_points[5],
        (*walk_points[6][:2], 0.5),
    ]
    return [
        *make_series_points("wave", wave),
        *walk_points[:60],
        *walk_points[95:],
        *irregular_points,
        *make_series_points(
            "walk",
            rng.normal(size=150).cumsum(),
            datetime(1969, 12, 31, 20, tzinfo=timezone.utc),
        ),
        *make_series_points("constant", [0.1] * 90),
        *make_series_points("ramp", np.arange(60.0)),
        *make_series_points("all null", [None] * 30),
        *(
            row
            for n in (1, 2, 3, 4, 21, 22, 23)
            for row in make_series_points(f"süd {n}", rng.normal(size=n))
        ),
        ("no times", None, 1.0),
    ]


def _make_edge_case_forecasts(rng: np.random.Generator) -> list[tuple]:
    model_keys = [(1, "R10", "lr"), (1, "R10", "rf"), (1, "R2", "lr")]
    model_keys += [(2, "R10", "RF"), (2, "R10", "gru"), (2, "r10", "rf")]
    rows = [
        (*key, START + step * STEP, *rng.normal(50, 5, 2))
        for key in model_keys
        for step in range(0, 60, 2)
    ]
    rows += [
        (1, "R10", "lr", START + (2 * i + 1) * STEP, value, 1.0)
        for i, value in enumerate((*MISSING_VALUES, -3.0))
    ]
    rows += [(3, "R1", "lr", START + step * STEP, 0.0, 0.5) for step in range(3)]
    return rows + rows[:25] + [(4, "R1", "rf", START, 1.0, None)]


def _make_edge_case_panel_forecasts(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (1, START + step * STEP, *rng.normal(50, 5, (2, 14)).tolist())
        for step in range(340)
        if step % 50 != 9
    ]
    arrays = [
        None,
        [],
        [1.0] * 9,
        [2.0] * 20,
        [*MISSING_VALUES, *[3.0] * 10],
        [0.0] * 14,
        [4.0] * 14,
    ]
    rows += [(2, START + step * STEP, y, [2.5] * 14) for step, y in enumerate(arrays)]
    rows += [
        (3, START + step * STEP, [float(step)] * 14, yhat)
        for step, yhat in enumerate(arrays)
    ]
    return rows + rows[::7] + [(2, START + 5.5 * STEP, [1.0] * 14, [1.0] * 14)]
