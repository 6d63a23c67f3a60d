"""Hilbert curve sharding for data skipping: a filter on any of the clustering columns can skip most files.

Each column is quantised by rank, which preserves its order and spreads skewed values evenly. Rows are
sorted by the Hilbert index of their cell and range-partitioned into sorted runs. Each run covers a
compact bounding box of cells, so Parquet's per-file min/max statistics are tight for every
clustering column. Only native Spark SQL is used, and the texts are shuffled once.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from rigsight.llm.corpus import restore_original_columns, nest_original_columns
from rigsight.operators.groups import summarize
from rigsight.operators.ordering import over, with_running_totals
from rigsight.workspace import Output, Scratch, task_count

DIMENSIONS = ("lang", "source", "n_chars")

# Document size in bytes: the text plus one separator.
DOCUMENT_SIZE = "coalesce(octet_length(text), 0) + 1L"


def hilbert_index(cell: str, n_axes: int, bits: int) -> str:
    """Return the SQL for the Hilbert index of an array of coordinates below ``2 ** bits`` (Skilling 2004)."""
    steps = f"sequence(0, {n_axes * bits - 1})"
    axis = f"step % {n_axes}"
    level = f"int({bits - 1} - step div {n_axes})"
    low_bit_mask = f"(shiftleft(1L, {level}) - 1)"
    reflect_or_swap = f"""transform(point, (value, place) -> CASE
        WHEN getbit(point[{axis}], {level}) = 1 THEN if(place = 0, value ^ {low_bit_mask}, value)
        WHEN place IN (0, {axis}) THEN value ^ ((point[0] ^ point[{axis}]) & {low_bit_mask})
        ELSE value END)"""
    decode_gray = f"aggregate({steps}, 0L, (code, step) -> 2 * code + ((code & 1) ^ getbit(point[{axis}], {level})))"
    initial_point = f"CAST({cell} AS array<bigint>)"
    return f"aggregate({steps}, {initial_point}, (point, step) -> {reflect_or_swap}, point -> {decode_gray})"


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard``, and ``slot`` (its 0-based row number within the shard).

    Shards are contiguous ranges of the curve whose row counts differ by at most one; with fewer rows
    than shards, some are empty. Nulls sort first in each dimension. Within a cell, rows are ordered
    by a hash of their id, so that a cell of any size can be split, and then by id and text.
    Each output partition is one sorted run, and the runs are roughly equal in bytes.
    """
    tiebreak_bits = 63 - bits * len(dimensions)
    if n_shards < 1 or not 16 <= tiebreak_bits < 63:
        raise ValueError(
            "Sharding needs at least one shard, and 1 to 47 bits over all dimensions."
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    rows = nest_original_columns(
        docs, doc_id="doc_id", weight=DOCUMENT_SIZE, **dict(zip(axes, dimensions))
    )
    cell = array(
        *(
            _lookup_bucket(axis, lower_bounds)
            for axis, lower_bounds in _compute_level_boundaries(
                rows, axes, 1 << bits
            ).items()
        )
    )
    tiebreak_expr = (
        f"shiftrightunsigned(xxhash64(doc_id, {', '.join(axes)}), {64 - tiebreak_bits})"
    )
    rows = (
        rows.withColumn("cell", cell)
        .selectExpr("*", f"{hilbert_index('cell', len(axes), bits)} AS curve_index")
        .selectExpr(
            "original",
            "weight",
            "curve_index",
            f"shiftleft(curve_index, {tiebreak_bits}) | {tiebreak_expr} AS position",
        )
    )

    sizes = summarize(
        rows, ["position"], scale="0", weight="sum(weight)", n_rows="count(*)"
    )
    runs = _equal_weight_buckets(sizes, ["position"], task_count(docs.sparkSession))
    *row_offsets, n_rows = itertools.accumulate((run.n_rows for run in runs), initial=0)
    ranked = (
        rows.withColumn(
            "run",
            _lookup_bucket(
                "position", {i: run.start.position for i, run in enumerate(runs)}
            ),
        )
        .repartitionById(max(len(runs), 1), "run")
        .selectExpr(
            "*",
            f"row_number() {over(['run'], 'position, original.doc_id, original.text')} - 1L AS place",
        )
        .selectExpr(
            "*",
            f"place + array({', '.join(map(str, row_offsets or [0]))})[run] AS rank",
        )
        .selectExpr("*", f"int(rank * {n_shards} div {max(n_rows, 1)}) AS shard")
    )
    first_rank = f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}"
    return restore_original_columns(
        ranked, curve_index="curve_index", shard="shard", slot=f"rank - {first_rank}"
    )


def write_shards(
    docs: DataFrame,
    output: Output,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Write the result of :func:`assign_shards` to the ``shards`` table, partitioned by shard with one file per run."""
    return output.save(
        "shards",
        assign_shards(docs, n_shards, dimensions),
        partition_by=["shard"],
        compression="zstd",
    )


def list_file_ranges(
    shards: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """List the written files with the min and max of each dimension, for readers that do their own file pruning."""
    range_aggs = {
        f"{bound}_{name}": f"{bound}({name})"
        for name in dimensions
        for bound in ("min", "max")
    }
    return summarize(
        shards.withColumn("file", input_file_name()),
        ["shard", "file"],
        n_rows="count(*)",
        **range_aggs,
    )


def _compute_level_boundaries(
    rows: DataFrame, axes: Sequence[str], n_levels: int
) -> dict[str, dict]:
    """Return the lower bound of each non-empty quantisation level, per axis."""
    histograms = (
        summarize(rows, [axis], scale=str(i), weight="count(*)", n_rows="count(*)")
        for i, axis in enumerate(axes)
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        histograms,
    )
    lower_bounds = {axis: {} for axis in axes}
    for level in _equal_weight_buckets(combined, axes, n_levels):
        lower_bounds[axes[level.scale]][level.part] = level.start[level.scale]
    return lower_bounds


def _equal_weight_buckets(
    histogram: DataFrame, order_by: Sequence[str], n_buckets: int
) -> list:
    """Split the distinct values of each ``scale`` into buckets of equal ``weight``, without sampling or a global window.

    Returns at most ``n_buckets`` sorted rows per scale, with each bucket's ``start`` value and ``n_rows``.
    """
    with Scratch(histogram.sparkSession) as scratch:
        partitioned = histogram.repartitionByRange("scale", *order_by).withColumn(
            "range_no", spark_partition_id()
        )
        cumulative = with_running_totals(
            scratch.store(partitioned),
            ["scale"],
            ", ".join(order_by),
            "range_no",
            {"reached": "weight"},
        )
        bucketed = cumulative.selectExpr(
            "*", f"int((reached - weight / 2D) / reached_total * {n_buckets}) AS part"
        )
        buckets = summarize(
            bucketed,
            ["scale", "part"],
            start=f"min(struct({', '.join(order_by)}))",
            n_rows="sum(n_rows)",
        )
        return sorted(buckets.collect())


def _lookup_bucket(column: str, lower_bounds: dict) -> Column:
    """Binary search the ascending ``lower_bounds`` for the key of the last bound at or below the column value."""
    if len(lower_bounds) < 2:
        return lit(next(iter(lower_bounds), 0))
    values = lit(list(lower_bounds.values()))
    strides = lit(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(values, index + stride) <= col(column), index + stride
        ).otherwise(index)

    return lit(list(lower_bounds))[aggregate(strides, lit(0), advance)]
