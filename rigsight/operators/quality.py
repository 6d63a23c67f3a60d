"""Data quality checks and cleaning for 5-minute means.

The audit and the validity filter intentionally use different rules. The audit flags physically
impossible values. The filter also rejects nulls and out-of-range temperature or flow.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rigsight.functions.numbers import literal
from rigsight.functions.rowwise import array_of
from rigsight.operators.groups import summarize
from rigsight.operators.ordering import over, with_running_totals, time_block
from rigsight.operators.quantiles import nearest_rank, order_statistics
from rigsight.operators.reshape import sensor_columns, summarize_sensors
from rigsight.schema import CONTEXT_MEANS, RIG_KEY
from rigsight.workspace import task_count

# Physically impossible values.
AUDIT_RULES = {
    "rh_low": "rh_mean < 0",
    "rh_high": "rh_mean > 100",
    "co_low": "co_mean < 0",
    "heater_low": "heater_v_mean <= 0",
    "heater_high": "heater_v_mean > 1.2D",
    "res_low": "res_mean <= 0",
}

# The operating range of each mean; ``{0}`` is a placeholder for the column.
VALID_RANGES = {
    "rh_mean": "{0} >= 0 AND {0} <= 100",
    "co_mean": "{0} >= 0",
    "temp_mean": "{0} >= -30 AND {0} <= 80",
    "flow_mean": "{0} > 0",
    "heater_v_mean": "{0} > 0 AND {0} <= 1.2D",
    "res_mean": "{0} > 0",
}

_AUDITED_FOR_NULLS = ("co_mean", "rh_mean", "temp_mean", "heater_v_mean", "res_mean")


def _violates_any_rule(rules: Mapping[str, str]) -> str:
    return f"coalesce({' OR '.join(rules.values())}, false)"


def _is_valid(ranges: Mapping[str, str]) -> str:
    return f"coalesce({' AND '.join(predicate.format(column) for column, predicate in ranges.items())}, false)"


def audit(series: DataFrame, rules: Mapping[str, str] = AUDIT_RULES) -> DataFrame:
    """Return one row with the series' row count, null counts and number of rows that violate a rule."""
    null_counts = {
        f"null_{name.removesuffix('_mean')}": f"count_if({name} IS NULL)"
        for name in _AUDITED_FOR_NULLS
    }
    return summarize(
        series,
        [],
        n_rows="count(*)",
        **null_counts,
        bad_rows=f"count_if({_violates_any_rule(rules)})",
    )


def find_violations(
    series: DataFrame, rules: Mapping[str, str] = AUDIT_RULES
) -> DataFrame:
    """Keep the rows that violate a rule, and list the violated rules in ``broken_rules``."""
    violation_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in rules.items()
    )
    return series.filter(_violates_any_rule(rules)).selectExpr(
        "*", f"concat_ws(',', {violation_exprs}) AS broken_rules"
    )


def filter_valid(
    series: DataFrame, ranges: Mapping[str, str] = VALID_RANGES
) -> DataFrame:
    """Keep the rows whose means are all non-null and in range."""
    return series.filter(_is_valid(ranges))


def count_valid_steps(steps: DataFrame, keys: Sequence[str] = RIG_KEY) -> DataFrame:
    """Add the per-sensor arrays ``valid_so_far`` and ``valid_in_all`` to materialized wide-format steps.

    They hold the inclusive running count and the total count of each sensor's rows that pass :func:`filter_valid`.
    """
    context_ranges = {name: VALID_RANGES[name] for name in CONTEXT_MEANS}
    valid_flags = {
        f"{col}_valid": f"int({_is_valid(context_ranges | {col: VALID_RANGES['res_mean']})})"
        for col in sensor_columns(steps)
    }
    return with_running_totals(
        steps, keys, "t5", time_block("t5"), valid_flags
    ).selectExpr(
        *steps.columns,
        f"{array_of(valid_flags)} AS valid_so_far",
        f"{array_of(f'{name}_total' for name in valid_flags)} AS valid_in_all",
    )


def count_dropped_rows(series: DataFrame, keys: Sequence[str] = RIG_KEY) -> DataFrame:
    """Count the rows that the validity filter drops, per reason, and how many of them the audit doesn't flag."""
    is_valid = _is_valid(VALID_RANGES)
    failure_counts = {
        f"fail_{name.removesuffix('_mean')}": f"count_if(NOT {_is_valid({name: predicate})})"
        for name, predicate in VALID_RANGES.items()
    }
    return summarize(
        series,
        keys,
        n_rows="count(*)",
        n_kept=f"count_if({is_valid})",
        n_dropped=f"count_if(NOT {is_valid})",
        n_unaudited=f"count_if(NOT {is_valid} AND NOT {_violates_any_rule(AUDIT_RULES)})",
        **failure_counts,
    )


def melt_valid_means(steps: DataFrame) -> DataFrame:
    """Unpivot the six means of the valid series rows into ``column_name``, ``value`` and ``weight``.

    The input is in wide format, so each context mean appears once, weighted by the step's valid sensor count.
    """
    sensor_cols = sensor_columns(steps)
    sensor_predicate = VALID_RANGES["res_mean"]
    n_valid = " + ".join(
        f"if({sensor_predicate.format(name)}, 1, 0)" for name in sensor_cols
    )
    valid_context_steps = filter_valid(
        steps, {name: VALID_RANGES[name] for name in CONTEXT_MEANS}
    )
    names_expr = array_of(map(repr, [*CONTEXT_MEANS, *["res_mean"] * len(sensor_cols)]))
    weight_expr = f"if(place < {len(CONTEXT_MEANS)}, n_valid, int({sensor_predicate.format('value')}))"
    return (
        valid_context_steps.selectExpr("*", f"{n_valid} AS n_valid")
        .selectExpr(
            "n_valid",
            f"posexplode({array_of([*CONTEXT_MEANS, *sensor_cols])}) AS (place, value)",
        )
        .selectExpr(
            f"{names_expr}[place] AS column_name", "value", f"{weight_expr} AS weight"
        )
        .filter("weight > 0")
    )


def compute_clipping_bounds(
    values: DataFrame,
    lower_quantile: float = 0.01,
    upper_quantile: float = 0.99,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return ``n``, ``bound_low`` and ``bound_high`` per ``column_name`` of weighted values.

    The bounds are the observed values at ranks ``ceil(lower_quantile * n)`` and
    ``ceil(upper_quantile * n)``, to within ``rank_error * n`` ranks.
    """
    ranks = {
        "bound_low": nearest_rank(lower_quantile),
        "bound_high": nearest_rank(upper_quantile),
    }
    return order_statistics(
        values, ["column_name"], "value", ranks, "weight", rank_error
    )


def _collect_bound_literals(bounds: DataFrame) -> dict[str, tuple[str, str]]:
    rows = bounds.select("column_name", "bound_low", "bound_high").collect()
    return {name: (literal(low), literal(high)) for name, low, high in rows}


def winsorize(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clip each column's values to its bounds. Nulls stay null."""
    clip_exprs = {
        name: f"CASE WHEN {name} < {low} THEN {low} WHEN {name} > {high} THEN {high} ELSE {name} END AS {name}"
        for name, (low, high) in _collect_bound_literals(bounds).items()
    }
    return df.selectExpr(*(clip_exprs.get(name, name) for name in df.columns))


def build_clipping_report(
    df: DataFrame, columns: Sequence[str], bounds: DataFrame
) -> DataFrame:
    """Return each column's bounds and the number of values clipped at each bound."""
    bound_literals = dict.fromkeys(
        columns, ("double(NULL)", "double(NULL)")
    ) | _collect_bound_literals(bounds)
    report_structs = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n, {low} AS bound_low, {high} AS bound_high, "
        f"count_if({name} < {low}) AS n_raised, count_if({name} > {high}) AS n_lowered)"
        for name, (low, high) in bound_literals.items()
    )
    return summarize(df, [], reports=f"array({report_structs})").selectExpr(
        "inline(reports)"
    )


def compute_coverage(steps: DataFrame, keys: Sequence[str] = RIG_KEY) -> DataFrame:
    """Compute completeness and freshness metrics per sensor from wide-format steps.

    Each time block is aggregated to its longest outage and the positions of its first and last non-null
    values. Outages that span blocks are measured between those positions.
    """
    block_keys = [*keys, "block"]
    sensor_cols = sensor_columns(steps)
    running_window = over(block_keys, "t5", "UNBOUNDED PRECEDING AND CURRENT ROW")
    presence = (
        steps.selectExpr(
            *keys,
            "t5",
            f"{time_block('t5')} AS block",
            *(f"{col} IS NOT NULL AS {col}" for col in sensor_cols),
        )
        .repartition(task_count(steps.sparkSession), *block_keys)
        .selectExpr("*", f"row_number() {over(block_keys, 't5')} AS place")
        .selectExpr(
            "*",
            *(
                f"max(if({col}, place, 0)) {running_window} AS {col}_seen"
                for col in sensor_cols
            ),
        )
    )
    block_stats = summarize_sensors(
        presence,
        block_keys,
        n_steps="count(*)",
        n_missing="count_if(NOT {r})",
        first_t5="min(if({r}, t5, NULL))",
        last_t5="max(if({r}, t5, NULL))",
        n_leading="count_if({r}_seen = 0)",
        last_place="nullif(max({r}_seen), 0)",
        longest="max(place - {r}_seen)",
    )
    sensor_keys = [*keys, "sensor_id"]
    preceding_window = over(sensor_keys, "block", "UNBOUNDED PRECEDING AND 1 PRECEDING")
    block_outages = block_stats.selectExpr(
        "*", f"coalesce(sum(n_steps) {preceding_window}, 0) AS n_before"
    ).selectExpr(
        "*",
        f"n_before + n_leading - coalesce(max(n_before + last_place) {preceding_window}, 0) AS spanning",
    )
    return summarize(
        block_outages,
        sensor_keys,
        n_steps="sum(n_steps)",
        n_missing="sum(n_missing)",
        first_t5="min(first_t5)",
        last_t5="max(last_t5)",
        longest_outage="max(greatest(longest, spanning))",
    )
