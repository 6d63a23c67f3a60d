"""Quantiles of groups of any size.

Spark's exact ``percentile`` collects a group's distinct values in one task. The exact quantiles here
iteratively refine histograms around the target ranks instead, and sort only the few values that remain.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rigsight.functions.numbers import literal, magnitude_bucket
from rigsight.functions.rowwise import array_of
from rigsight.operators.groups import join_summary, summarize
from rigsight.operators.ordering import over
from rigsight.operators.reshape import melt, fill_missing_labels
from rigsight.workspace import materialize, task_count

# A range with more values than this is split again; a smaller one is sorted.
MAX_VALUES_TO_SORT = 250_000

_SPLIT_FANOUT = 4096


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    ranks: Mapping[str, str],
    weight_expr: str = "1",
    rank_error: float = 0.0,
) -> DataFrame:
    """Return, per key, the count ``n`` of values and the value at each named one-based rank.

    Ranks are SQL expressions in ``n``. ``weight_expr`` is each row's frequency weight, and nulls and NaNs are
    ignored. With a ``rank_error``, the search ends as soon as it is within ``rank_error * n`` ranks.
    """
    values = (
        df.selectExpr(
            *keys, f"double({value_expr}) AS value", f"bigint({weight_expr}) AS weight"
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .selectExpr("*", f"{magnitude_bucket('value')} AS bucket")
    )
    rank_conditions = {
        name: f"({rank}) > below AND ({rank}) <= below + size"
        for name, rank in ranks.items()
    }
    has_target_rank = " OR ".join(rank_conditions.values())
    needs_refinement = f"(low < high AND size - 1 > {literal(rank_error)} * n)"

    ranges = materialize(_build_coarse_ranges(values, keys).filter(has_target_rank))
    while (
        max_range_size := ranges.filter(needs_refinement)
        .selectExpr("max(size)")
        .first()[0]
    ):
        candidates = join_summary(values, ranges, [*keys, "bucket"]).filter(
            f"{needs_refinement} AND value >= low AND value <= high"
        )
        ranges = ranges.filter(f"NOT {needs_refinement}").unionByName(
            _refine_ranges(candidates, keys).filter(has_target_rank)
        )
        if max_range_size <= MAX_VALUES_TO_SORT:
            break
        ranges = materialize(ranges)
    rank_aggregates = {
        name: f"max(low) FILTER (WHERE {condition})"
        for name, condition in rank_conditions.items()
    }
    return summarize(ranges, keys, n="max(n)", **rank_aggregates)


def _histogram(values: DataFrame, bin_keys: Sequence[str]) -> DataFrame:
    return summarize(
        values, bin_keys, size="sum(weight)", low="min(value)", high="max(value)"
    )


def _build_coarse_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint ranges ``low`` to ``high`` of ``size`` values each; ``below`` counts the smaller values."""
    return _histogram(values, [*keys, "bucket"]).selectExpr(
        "*",
        f"sum(size) {over(keys, 'bucket')} - size AS below",
        f"sum(size) {over(keys)} AS n",
    )


def _refine_ranges(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split the candidate values' ranges: small ones into distinct values, large ones into equal-width bins."""
    bin_expr = f"if(size <= {MAX_VALUES_TO_SORT}, value, floor((value - low) / (high - low) * {_SPLIT_FANOUT}))"
    parent_keys = [*keys, "bucket", "n", "below"]
    bins = _histogram(
        candidates.selectExpr(*parent_keys, "value", "weight", f"{bin_expr} AS part"),
        [*parent_keys, "part"],
    )
    return bins.selectExpr(
        "* EXCEPT (below, part)",
        f"below + sum(size) {over(parent_keys, 'part')} - size AS below",
    )


def nearest_rank(probability: float) -> str:
    """Return the rank expression ``ceil(probability * n)``, using decimals so that 0.07 * 100 is exactly 7."""
    return f"greatest(ceil({probability!r}BD * n), 1)"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_expr: str, **probabilities: float
) -> DataFrame:
    """Return, per key, ``n`` and the named exact quantiles, linearly interpolated between adjacent values."""
    positions = {name: f"{literal(p)} * (n - 1)" for name, p in probabilities.items()}
    ranks = {
        f"{name}_{rounding}": f"{rounding}({position}) + 1"
        for name, position in positions.items()
        for rounding in ("floor", "ceil")
    }
    interpolation_exprs = (
        f"{name}_floor + ({position} - floor({position})) * ({name}_ceil - {name}_floor) AS {name}"
        for name, position in positions.items()
    )
    return order_statistics(df, keys, value_expr, ranks).selectExpr(
        *keys, "n", *interpolation_exprs
    )


def approx_quantiles_expr(
    value_expr: str, probabilities: Sequence[float], rank_error: float
) -> str:
    """Return the one-pass aggregate for observed values within ``rank_error * n`` ranks of the quantiles."""
    return f"percentile_approx({value_expr}, {array_of(map(literal, probabilities))}, {round(2 / rank_error)})"


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce input partitions so the number of sketches to merge scales with cluster size, not data size."""
    return df.coalesce(task_count(df.sparkSession))


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 1e-4,
    **probabilities: float,
) -> DataFrame:
    """Return, per ``column_name``, the exact count ``n`` and observed values approximating the named quantiles."""
    values = melt(df.selectExpr(*columns), columns, "column_name", "value")
    ranks = {
        name: nearest_rank(probability) for name, probability in probabilities.items()
    }
    quantiles = order_statistics(
        values, ["column_name"], "value", ranks, rank_error=rank_error
    )
    return fill_missing_labels(quantiles, "column_name", columns).fillna({"n": 0})
