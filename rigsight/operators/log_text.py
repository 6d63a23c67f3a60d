"""Permissive parsing and validation of raw log lines in a ``line_text`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rigsight.functions.numbers import finite_or_null, is_finite, parse_decimal
from rigsight.operators.groups import summarize
from rigsight.operators.timeline import with_run_start
from rigsight.schema import RUN_FIELDS

DEFECTS = ("short", "long", "unreadable")
LINE_CLASSES = ("header", "blank", *DEFECTS, "good")

_IS_HEADER = "startswith(line_text, 'Time')"

# Fast path: nearly all lines are twenty short decimals, which one regex match validates without splitting.
_WELL_FORMED_LINE_PATTERN = (
    r"\A" + ",".join([r"-?\d{1,20}+(?:\.\d*+)?+"] * len(RUN_FIELDS)) + r"\z"
)


def parse_numbers(df: DataFrame, text_exprs: Mapping[str, str]) -> DataFrame:
    """Parse each text expression into the named numeric column. Invalid or non-finite values become null."""
    passthrough_cols = [name for name in df.columns if name not in text_exprs]
    parsed = df.selectExpr(
        *passthrough_cols,
        *(f"{parse_decimal(expr)} AS {name}" for name, expr in text_exprs.items()),
    )
    return parsed.selectExpr(
        *passthrough_cols, *(f"{finite_or_null(name)} AS {name}" for name in text_exprs)
    )


def extract_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop header lines and extract the given run fields from the remaining lines by position.

    Blank and malformed lines are kept, with nulls for missing fields.
    """
    positions = {field: RUN_FIELDS.index(field) for field in fields}
    split_expr = f"split(line_text, ',', {max(positions.values()) + 2}) AS pieces"
    data_lines = lines.filter(f"NOT {_IS_HEADER}").selectExpr(
        "* EXCEPT (line_text)", split_expr
    )
    return parse_numbers(
        data_lines,
        {field: f"get(pieces, {index})" for field, index in positions.items()},
    ).drop("pieces")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class``: the first of ``LINE_CLASSES`` that matches the line."""
    n_fields = len(RUN_FIELDS)
    split_expr = f"split(line_text, ',', {n_fields + 1})"
    line_class = f"""
        CASE WHEN line_text RLIKE r'{_WELL_FORMED_LINE_PATTERN}' THEN 'good'
             WHEN {_IS_HEADER} THEN 'header'
             WHEN trim(line_text) = '' THEN 'blank'
             WHEN size({split_expr}) < {n_fields} THEN 'short'
             WHEN size({split_expr}) > {n_fields} THEN 'long'
             WHEN forall({split_expr}, piece -> {is_finite(parse_decimal("piece"))}) THEN 'good'
             ELSE 'unreadable' END"""
    return lines.selectExpr("*", f"{line_class} AS line_class")


def count_defects(classified_lines: DataFrame) -> DataFrame:
    """Count each file's lines per class, and flag whether its name contains a valid start timestamp."""
    counts = {"n_lines": "count(*)"} | {
        f"n_{name}": f"count_if(line_class = '{name}')" for name in LINE_CLASSES
    }
    file_stats = with_run_start(
        summarize(classified_lines, ["rig_id", "file_path"], **counts)
    )
    return file_stats.selectExpr(
        "rig_id", "file_path", "start_ts IS NOT NULL AS has_start", *counts
    )
