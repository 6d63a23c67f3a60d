"""Grouped aggregation, and skew-aware joins of group summaries back to their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rigsight.workspace import materialize

BROADCAST_BYTES = 32 << 20
HOT_GROUP_ROWS = 1_000_000

# Any group outside the largest ten thousand holds under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 48
_SLOT_BYTES = "8L"
_SALT_BUCKETS = 32


def summarize(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Return one row per key, with a column for each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows (``inner`` or ``left``) to a summary that has one or a few rows per key.

    The summary is materialized first, and broadcast if its estimated size is small enough. Otherwise
    a sort-merge join is used, with a separate broadcast join for hot keys to avoid shuffling their rows.
    The hot keys of a stream aren't known in advance, so all its keys are salted instead.
    """
    summary = materialize(summary)
    if fits_broadcast(summary):
        return rows.join(broadcast(summary), list(keys), how)
    return (_salted_join if rows.isStreaming else _skew_join)(
        rows, summary, list(keys), how
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast threshold."""
    return _size_in_bytes(df) <= BROADCAST_BYTES


def _size_in_bytes(df: DataFrame) -> int:
    return (
        df.selectExpr(
            f"sum({_ROW_OVERHEAD_BYTES} + {_fields_bytes('', df.schema, 0)})"
        ).first()[0]
        or 0
    )


def _fields_bytes(prefix: str, schema: StructType, depth: int) -> str:
    size_exprs = (
        _value_bytes(
            f"{prefix}`{field.name.replace('`', '``')}`", field.dataType, depth
        )
        for field in schema
    )
    return " + ".join(size_exprs) or "0"


def _value_bytes(value_expr: str, kind: DataType, depth: int) -> str:
    """Return the SQL expression for a value's size in bytes: its fixed-width slot plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        payload_size = f"octet_length({value_expr})"
    elif isinstance(kind, StructType):
        payload_size = _fields_bytes(f"{value_expr}.", kind, depth)
    elif isinstance(kind, MapType):
        element_types = {
            f"map_keys({value_expr})": kind.keyType,
            f"map_values({value_expr})": kind.valueType,
        }
        payload_size = " + ".join(
            _value_bytes(expr, ArrayType(dtype), depth)
            for expr, dtype in element_types.items()
        )
    elif isinstance(kind, ArrayType):
        element_size = _value_bytes(f"item_{depth}", kind.elementType, depth + 1)
        summed_sizes = f"aggregate({value_expr}, 0L, (sum_{depth}, item_{depth}) -> sum_{depth} + {element_size})"
        payload_size = (
            f"{element_size} * array_size({value_expr})"
            if element_size == _SLOT_BYTES
            else summed_sizes
        )
    else:
        return _SLOT_BYTES
    return f"{_SLOT_BYTES} + coalesce({payload_size}, 0)"


def _salted_join(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salted = rows.selectExpr("*", f"pmod(hash(*), {_SALT_BUCKETS}) AS _salt")
    replicated_summary = summary.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted.join(replicated_summary.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _skew_join(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_key_counts = summarize(rows, keys, n_rows="count(*)").filter(
        f"n_rows > {HOT_GROUP_ROWS}"
    )
    hot_keys = broadcast(
        materialize(
            hot_key_counts.orderBy(desc("n_rows")).limit(_MAX_HOT_KEYS).drop("n_rows")
        )
    )
    if hot_keys.isEmpty():
        return rows.join(summary.hint("merge"), keys, how)
    hot_joined = rows.join(hot_keys, keys, "left_semi").join(
        broadcast(summary.join(hot_keys, keys, "left_semi")), keys, how
    )
    return hot_joined.unionByName(
        rows.join(hot_keys, keys, "left_anti").join(summary.hint("merge"), keys, how)
    )
