"""Column names and constants for rig logs and the tables derived from them."""

from datetime import datetime, timezone

SENSOR_IDS = tuple(f"R{number}" for number in range(1, 15))
SENSOR_COLUMNS = tuple(sensor_id.lower() for sensor_id in SENSOR_IDS)

# Default sensor for single-sensor reports.
FOCUS_SENSOR = "R10"

# Maximum number of neural network forecasts per rig in a trace.
TRACE_POINTS = 300

# Chamber conditions: raw measurements and their per-step means.
CONTEXT_MEASURES = ("co_ppm", "humidity_rh", "temp_c", "flow_ml_min", "heater_v")
CONTEXT_MEANS = ("co_mean", "rh_mean", "temp_mean", "flow_mean", "heater_v_mean")

MEASURES = CONTEXT_MEASURES + SENSOR_COLUMNS
STEP_MEANS = CONTEXT_MEANS + SENSOR_COLUMNS
SERIES_MEANS = (*CONTEXT_MEANS, "res_mean")

# Run file fields, in CSV column order.
RUN_FIELDS = ("time_s", *MEASURES)

READING_COLUMNS = ("rig_id", "file_path", "start_ts", "timestamp_raw", *RUN_FIELDS)
SERIES_COLUMNS = ("rig_id", "sensor_id", "t5", "timestamp_norm", *SERIES_MEANS)

# Key columns for a rig, a physical sensor, a sensor position across the fleet, and a probe.
RIG_KEY = ("rig_id",)
RIG_SENSOR_KEY = ("rig_id", "sensor_id")
SENSOR_KEY = ("sensor_id",)
PROBE_KEY = ("series_id",)

STEP_SECONDS = 300

# Start of every rig's normalized (gap-free) timeline.
TIMELINE_ANCHOR = datetime(2025, 9, 1, tzinfo=timezone.utc)
