"""Classify pages by URL alone, before anything is fetched or parsed.

Hand-written rules take precedence where they match. Other URLs are classified by a logistic regression
on hashed character n-grams of the host and path, which generalizes from a few labelled URLs to unlisted
sites. Classification is a single native projection, without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expr,
    from_json,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rigsight.llm.corpus import restore_original_columns, nest_original_columns
from rigsight.workspace import materialize

_GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_URL_PARTS = {
    "host": f"translate(regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH}', 1), "
    f"'{ascii_uppercase}', '{ascii_lowercase}')",
    "path": f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH}', 2)",
}


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic model of whether a URL should be blocked, with an intercept and a weight per hash bucket."""

    intercept: float
    weights: Sequence[float] = (0.0,)

    def block_probability(self, ngrams: Column) -> Column:
        """Score an array of n-gram hashes, using the same bucketing as ``HashingTF``."""
        # A JSON string reaches the JVM in a single call, and is constant-folded into an array there.
        weights = from_json(
            lit(f"[{','.join(f'{weight:.7g}' for weight in self.weights)}]"),
            "array<float>",
        )
        margin = aggregate(
            ngrams,
            lit(self.intercept),
            lambda acc, ngram: acc + weights[pmod(F.hash(ngram), len(self.weights))],
        )
        return 1 / (1 + exp(-margin))


def _hashed_ngrams() -> Column:
    """Return the distinct n-gram hashes of host and path. Each part gets boundary markers and its own hash salt."""
    starts = "sequence(1, greatest(length(part) - n + 1, 1))"
    hashes_for_length = (
        f"transform({starts}, start -> xxhash64(part_no, substr(part, start, n)))"
    )
    hashes_for_part = (
        f"flatten(transform(array{_GRAM_LENGTHS}, n -> {hashes_for_length}))"
    )
    parts = "array(concat('^', host, '$'), concat('^', lower(path), '$'))"
    return expr(
        f"array_distinct(flatten(transform({parts}, (part, part_no) -> {hashes_for_part})))"
    )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 15,
    regularization: float = 0.01,
) -> UrlModel:
    """Fit a URL classifier on a DataFrame of ``url`` and boolean ``blocked``.

    At most ``max_examples`` distinct URLs are sampled by hash. Rows with a null are dropped,
    and a URL with conflicting labels counts as blocked. With only one class, the model always predicts
    that class; with no examples, it allows everything.
    """
    deduplicated = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    sample = deduplicated.orderBy(xxhash64("url"), "url").limit(max_examples)
    parsed = nest_original_columns(sample, label="double(blocked)", **_URL_PARTS)
    examples = materialize(parsed.select("label", _hashed_ngrams().alias("grams")))
    n_blocked, n_allowed = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_blocked or not n_allowed:
        return UrlModel(math.log((n_blocked + 1) / (n_allowed + 1)))
    features = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets
    ).transform(examples)
    model = LogisticRegression(regParam=regularization, tol=1e-4).fit(features)
    return UrlModel(model.intercept, model.coefficients.toArray().tolist())


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule``, a ``verdict`` and ``block_probability``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the
    path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by list order. If none matches, the rule is null
    and the verdict is 'block' if the probability exceeds ``threshold``, otherwise 'allow'.
    """
    host, path = col("host"), col("path")
    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(is_match, rule_struct).otherwise(matched_rule)
    scored = nest_original_columns(pages, **_URL_PARTS).withColumns(
        {"ruling": matched_rule, "risk": model.block_probability(_hashed_ngrams())}
    )
    predicted = when(col("risk") > threshold, "block").otherwise("allow")
    verdict = coalesce("ruling.verdict", predicted)
    return restore_original_columns(
        scored,
        host=host,
        path=path,
        rule="ruling.rule",
        verdict=verdict,
        block_probability="risk",
    )
