"""Multi-label toxicity classification with a classifier chain (Read et al. 2009).

Each link is a sparse logistic regression over the words, word stems and symbol runs in a text, plus the
probabilities predicted by earlier links. Links are trained on *out-of-fold* probabilities, so they
learn how reliable those are on unseen text. Text features are binary and have non-negative
weights, so adding benign text can't dilute a toxic passage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, first, lit, xxhash64

from rigsight.llm.corpus import (
    TEXT_DIGEST,
    restore_original_columns,
    nest_original_columns,
)
from rigsight.llm.lasso import IncidenceMatrix, fit_lasso, sigmoid
from rigsight.llm.words import SYMBOLS, Tokens, counts_to_offsets, iter_text_slices

_STEM_BYTES = 4

# Feature extraction uses many times the memory of its input text, and runs on every core during scoring.
_SCORING_BATCH_BYTES = 1 << 18

_LINK_COLUMNS = "dense array<double>, features array<bigint>, weights array<double>"


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. ``max_examples`` caps the labelled documents used, which are sampled by a seeded hash."""

    max_examples: int = 12_000
    folds: int = 3
    penalty: float = 0.25
    seed: int = 42


class ChainLink(NamedTuple):
    """The model for one category. ``dense`` holds the intercept, then a weight for each earlier category."""

    dense: np.ndarray
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain, with its links keyed by category in prediction order."""

    links: dict[str, ChainLink]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per category."""
        vocabulary = pd.Index(
            np.unique(np.concatenate([link.features for link in self.links.values()]))
        )
        text_idx, features = _extract_text_features(texts)
        feature_idx = vocabulary.get_indexer(features)
        text_idx, feature_idx = _distinct_pairs(
            text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
        )
        dense_inputs = np.ones((len(texts), 1))
        for link in self.links.values():
            weights = (
                pd.Series(link.weights, link.features)
                .reindex(vocabulary, fill_value=0)
                .to_numpy()
            )
            sparse_margin = np.bincount(text_idx, weights[feature_idx], len(texts))
            dense_inputs = np.column_stack(
                [dense_inputs, sigmoid(dense_inputs @ link.dense + sparse_margin)]
            )
        return dense_inputs[:, 1:]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain in ``categories`` order. ``labels`` has ``doc_id`` and a 0/1 column for each category.

    A null label excludes the document from that category only; a null text or id excludes it entirely.
    Texts are deduplicated to prevent leakage across folds, and conflicting labels resolve to 1. A category
    with no positive examples is never predicted.
    """
    targets = [f"target_{i}" for i in range(len(categories))]
    max_labels = [F.max(target).alias(target) for target in targets]
    sampled_labels = (
        labels.select(
            "doc_id",
            *(
                col(name).cast("double").alias(alias)
                for name, alias in zip(categories, targets)
            ),
        )
        .dropna(how="all", subset=targets)
        .groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(settings.seed), "doc_id"))
        .limit(settings.max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(expr(f"{TEXT_DIGEST} AS digest"))
        .agg(first("text").alias("text"), *max_labels)
        .orderBy("digest")
        .limit(settings.max_examples)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if featurized := [
            _featurize_batch(batch) for batch in iter_text_slices(batches)
        ]:
            for link in _train_links(
                pa.Table.from_batches(featurized), targets, settings
            ):
                yield pa.record_batch(
                    {
                        name: pa.array([values])
                        for name, values in link._asdict().items()
                    }
                )

    rows = examples.coalesce(1).mapInArrow(train, _LINK_COLUMNS).collect()
    links = [
        ChainLink(
            np.array(row.dense), np.array(row.features, np.int64), np.array(row.weights)
        )
        for row in rows
    ]
    return ClassifierChain(
        dict(
            zip(categories, links or map(_always_negative_link, range(len(categories))))
        )
    )


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``<category>_probability`` column for each category, and a ``rejected`` flag.

    A document is rejected if any ``reject_on`` category (all by default) exceeds the threshold. Texts
    are scored in full, without a shuffle. Null text is treated as empty.
    """

    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(
            [pa.record_batch({"text": texts})], _SCORING_BATCH_BYTES
        )
        probs = np.concatenate([chain.probabilities(batch["text"]) for batch in slices])
        return pa.FixedSizeListArray.from_arrays(probs.ravel(), probs.shape[1]).cast(
            pa.list_(pa.float64())
        )

    prob_exprs = {name: f"chances[{i}]" for i, name in enumerate(chain.links)}
    rejected = " OR ".join(
        f"{prob_exprs[name]} > {threshold!r}D" for name in reject_on or prob_exprs
    )
    # Marked non-deterministic only so that a downstream filter doesn't evaluate the UDF a second time.
    scored = nest_original_columns(docs, chances=predict.asNondeterministic()("text"))
    return restore_original_columns(
        scored,
        **{f"{name}_probability": sql for name, sql in prob_exprs.items()},
        rejected=rejected,
    )


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    words = Tokens(texts)
    symbols = Tokens(texts, SYMBOLS, fold_case=False)
    features = np.concatenate(
        [words.hashes(), words.stem_hashes(_STEM_BYTES), symbols.hashes()]
    )
    return np.concatenate(
        [words.owners(), words.owners(), symbols.owners()]
    ), features.view(np.int64)


def _distinct_pairs(
    text_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << 32 | feature_idx)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``text`` with a list of its distinct ``features``."""
    text_idx, features = _extract_text_features(batch["text"])
    feature_idx, vocabulary = pd.factorize(features)
    text_idx, feature_idx = _distinct_pairs(text_idx, feature_idx)
    feature_lists = pa.LargeListArray.from_arrays(
        counts_to_offsets(np.bincount(text_idx, minlength=len(batch))),
        vocabulary[feature_idx],
    )
    return batch.drop_columns("text").append_column("features", feature_lists)


def _always_negative_link(n_earlier: int) -> ChainLink:
    return ChainLink(
        np.array([-np.inf] + [0.0] * n_earlier), np.empty(0, np.int64), np.empty(0)
    )


def _train_links(
    examples: pa.Table, targets: Sequence[str], settings: ChainSettings
) -> Iterator[ChainLink]:
    features = examples["features"]
    n_examples = examples.num_rows
    row_idx = np.arange(n_examples, dtype=np.min_scalar_type(n_examples))
    sizes = pc.list_value_length(features)
    incidence = IncidenceMatrix(
        row_idx.repeat(sizes.to_numpy()), pc.list_flatten(features), n_examples
    )
    fold_ids = np.array(
        [digest[-1] % settings.folds for digest in examples["digest"].to_pylist()]
    )
    dense_inputs = np.ones((n_examples, 1))
    for i, target in enumerate(targets):
        has_label = examples[target].is_valid().to_numpy()
        labels = examples[target].fill_null(0).to_numpy()
        out_of_fold = np.zeros(n_examples)
        if labels.any():
            model = fit_lasso(
                dense_inputs, incidence, labels, has_label, settings.penalty
            )
            yield ChainLink(
                model.dense,
                incidence.features[model.sparse > 0],
                model.sparse[model.sparse > 0],
            )
            # The last link feeds no other link, so it needs no out-of-fold predictions.
            for fold in range(settings.folds if target != targets[-1] else 0):
                fold_model = fit_lasso(
                    dense_inputs,
                    incidence,
                    labels,
                    has_label & (fold_ids != fold),
                    settings.penalty,
                )
                out_of_fold[fold_ids == fold] = fold_model.predict(
                    dense_inputs, incidence
                )[fold_ids == fold]
        else:
            yield _always_negative_link(i)
        dense_inputs = np.column_stack([dense_inputs, out_of_fold])
