"""Expressions for sensor reading timestamps and time bins, all independent of the session time zone."""

from rigsight.schema import STEP_SECONDS

# Matches the first yyyyMMdd_HHmmss timestamp. Anchoring on the underscore avoids a match attempt at every digit.
_RUN_STAMP_PATTERN = r"_\d{6}(?<=(\d{8}_\d{6}))"

_YEAR_10000_MILLIS = 253_402_300_800_000
MICROS_PER_SECOND = 1_000_000


def extract_run_stamp(path: str) -> str:
    """Extract the first timestamp in a run file's path as a 14-digit integer, or null if there is none."""
    return f"try_cast(replace(nullif(regexp_extract({path}, r'{_RUN_STAMP_PATTERN}', 1), ''), '_', '') AS bigint)"


def run_stamp_to_timestamp(stamp: str) -> str:
    """Convert a yyyyMMddHHmmss integer to a UTC timestamp, or null if invalid. Twice as fast as string parsing."""
    year = f"int({stamp} div {100**5})"
    month, day, hour, minute, second = (
        f"int({stamp} div {100**exponent} % 100)" for exponent in (4, 3, 2, 1, 0)
    )
    timestamp = (
        f"try_make_timestamp({year}, {month}, {day}, {hour}, {minute}, {second}, 'Z')"
    )
    return f"if({year} > 0 AND {second} < 60, {timestamp}, NULL)"


def reading_time(start: str, offset_seconds: str) -> str:
    """Add an offset to the start time, rounding down to milliseconds. Return null outside the years 1970 to 9999."""
    millis = f"(unix_millis({start}) + 1000D * {offset_seconds})"
    return f"if({millis} >= 0 AND {millis} < {_YEAR_10000_MILLIS}, timestamp_millis(floor({millis})), NULL)"


def bin_start(
    timestamp: str, seconds: int = STEP_SECONDS, offset_seconds: int = 0
) -> str:
    """Floor a timestamp to the start of its bin. Bins are aligned to the epoch plus the offset."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros} - {offset_seconds * MICROS_PER_SECOND}, {seconds * MICROS_PER_SECOND}))"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add a whole number of seconds to a timestamp, using epoch time rather than wall-clock time."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def month_start_seconds(timestamp: str) -> str:
    """Return the start of the timestamp's UTC month in epoch seconds, regardless of the session time zone."""
    return f"86400L * unix_date(trunc(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))), 'MM'))"
