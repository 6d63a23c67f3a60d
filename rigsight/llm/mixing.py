"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan 1940), scales the weight of each cell (a combination
of column values) to each set of marginals in turn, until convergence. It works on one row per cell, so the
documents themselves are never shuffled by source. Everything is native Spark SQL.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from rigsight.functions.numbers import literal
from rigsight.llm.corpus import restore_original_columns, nest_original_columns
from rigsight.operators.groups import join_summary, summarize
from rigsight.operators.ordering import over
from rigsight.workspace import materialize

log = logging.getLogger(__name__)

# Tables with at most this many cells are raked in a single partition to avoid shuffles.
CELLS_PER_TASK = 200_000

_SWEEPS_PER_JOB = 5
_MAX_JOBS = 40
_TOLERANCE = 1e-6

# The weight of a fully sampled cell can grow without bound; this cap keeps it finite.
_MAX_WEIGHT = 1e100

# Shorter words are mostly function words, which carry no topic information.
_CONTENT_WORD_BYTES = 6


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to token counts raised to ``power``: 1 keeps the mix, and 0 makes it uniform."""

    power: float


Target = TemperedTarget | Mapping[str | None, float]


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens``, the whitespace-delimited word count, and a ``topic`` for corpora without topic labels.

    The topic is a MinHash bucket of the content words, so texts with more vocabulary overlap are more likely
    to share a topic. It is null for a text without content words. A null text has zero tokens.
    """
    df = nest_original_columns(
        docs,
        words=r"split(replace(replace(replace(text, '\n', ' '), '\t', ' '), '\r', ' '), ' ')",
    )
    word_hashes = f"transform(words, word -> if(octet_length(word) >= {_CONTENT_WORD_BYTES}, xxhash64(word), NULL))"
    n_tokens = "coalesce(array_size(array_remove(words, '')), 0)"
    return restore_original_columns(
        df, n_tokens=n_tokens, topic=f"int(pmod(array_min({word_hashes}), {n_topics}))"
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens_col: str = "n_tokens",
    seed: int = 42,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``sampled`` flag.

    In expectation, the sample contains ``token_share`` of all tokens, distributed according to each column's
    entry in ``targets``. Explicit weights are normalised over the observed values, and values without a weight
    are excluded. Null is treated as a regular value, and every document counts as at least one token.

    Sampling is without replacement. A value with too few tokens for its target is sampled in full, and the
    others make up the shortfall. If targets conflict, the last column takes precedence.
    The random draw is a hash of ID and text, so reruns are deterministic and duplicate rows get the same result.
    """
    if not 0 < token_share <= 1 or not targets:
        raise ValueError(
            "Mixing needs targets for at least one column, and a token share above 0 and up to 1."
        )
    axes = {f"axis_{i}": target for i, target in enumerate(targets.values())}
    df = nest_original_columns(
        docs,
        tokens=f"greatest(bigint({tokens_col}), 1)",
        draw=f"shiftrightunsigned(xxhash64({seed}, doc_id, text), 11) / {literal(2.0**53)}",
        **{axis: f"string({column})" for axis, column in zip(axes, targets)},
    )
    cell_key = f"xxhash64(to_json(struct({', '.join(axes)}))) AS cell"
    raked = rake_probabilities(
        summarize(df, list(axes), tokens="sum(tokens)"), axes, token_share
    )
    df = join_summary(
        df.selectExpr("original", "draw", cell_key),
        raked.selectExpr(cell_key, "probability"),
        ["cell"],
        "left",
    )
    return restore_original_columns(
        df, probability="probability", sampled="draw < probability"
    )


def rake_probabilities(
    cells: DataFrame, targets: Mapping[str, Target], token_share: float
) -> DataFrame:
    """Fit each cell's sampling ``probability`` so that the expected ``tokens`` meet the targets of all columns."""
    cells = materialize(cells)
    is_small = cells.count() <= CELLS_PER_TASK

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if is_small else df

    cells = _with_token_targets(
        coalesce_if_small(cells), targets, token_share
    ).withColumn("weight", lit(float(token_share)))
    for _ in range(_MAX_JOBS):
        for _ in range(_SWEEPS_PER_JOB):
            cells = cells.withColumn("previous", expr("least(weight, 1)"))
            for column in targets:
                expected_tokens = f"sum(tokens * least(weight, 1)) {over([column])}"
                scaled_weight = f"coalesce(weight * try_divide({column}_goal, {expected_tokens}), 0)"
                cells = cells.withColumn(
                    "weight", expr(f"least({scaled_weight}, {literal(_MAX_WEIGHT)})")
                )
        cells = coalesce_if_small(materialize(cells))
        max_change = (
            cells.selectExpr(
                "max(abs(try_divide(least(weight, 1), previous) - 1))"
            ).first()[0]
            or 0.0
        )
        if max_change <= _TOLERANCE:
            break
    else:
        log.warning(
            "The targets can hardly be met together; probabilities still move by %.1g a sweep",
            max_change,
        )
    return cells.selectExpr(*targets, "tokens", "least(weight, 1) AS probability")


def _with_token_targets(
    cells: DataFrame, targets: Mapping[str, Target], token_share: float
) -> DataFrame:
    """For each column, add the target number of sampled tokens for the row's value."""
    cells = cells.withColumns(
        {
            f"{column}_tokens": expr(f"sum(tokens) {over([column])}")
            for column in targets
        }
    )
    cells = cells.withColumns(
        {
            f"{column}_goal": _target_weight(column, target)
            for column, target in targets.items()
        }
    )
    # Prorate each value's target weight across its rows by token count, so that every value is counted once.
    weight_sum_exprs = (
        f"sum({column}_goal * tokens / {column}_tokens)" for column in targets
    )
    total_tokens, *weight_sums = cells.selectExpr(
        "sum(tokens)", *weight_sum_exprs
    ).first()
    for column, weight_sum in zip(targets, weight_sums):
        scale = token_share * total_tokens / weight_sum if weight_sum else 0.0
        cells = cells.withColumn(f"{column}_goal", col(f"{column}_goal") * scale)
    return cells


def _target_weight(column: str, target: Target) -> Column:
    if isinstance(target, TemperedTarget):
        return F.pow(f"{column}_tokens", float(target.power))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights can't be negative.")
    weights = {
        str(value): float(weight)
        for value, weight in target.items()
        if value is not None
    }
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values()))).cast(
        "map<string, double>"
    )
    explicit_weight = coalesce(try_element_at(weight_map, col(column)), lit(0.0))
    return when(isnull(column), float(target.get(None, 0))).otherwise(explicit_weight)
