"""Logistic regression with an L1 penalty, by coordinate descent on a growing working set (Friedman et al. 2010)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rigsight.llm.words import counts_to_offsets, concat_ranges

# These only affect convergence speed. Each pass adds up to this many features to the working set,
# or half the number of nonzero weights if that is larger.
_FEWEST_NEWCOMERS, _SWEEPS_PER_PASS = 24, 3

# The fit converges when no weight's gradient exceeds this. A fully misclassified example contributes 1 to a gradient.
_TOLERANCE = 0.01

# A small ridge penalty keeps the weights of the dense columns finite when the classes are separable.
_RIDGE = 0.02

_PAIRS_PER_BATCH = 1 << 17


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class IncidenceMatrix:
    """A sparse binary example-by-feature matrix in compressed sparse column layout.

    There are millions of (example, feature) pairs, so they use narrow dtypes and are processed in batches.
    """

    def __init__(
        self,
        examples: np.ndarray,
        features: np.ndarray | pa.ChunkedArray,
        n_examples: int,
    ):
        self.features = np.sort(pc.unique(features).to_numpy())
        self._n_examples = n_examples
        pa.default_memory_pool().release_unused()
        feature_indices = np.empty(len(examples), np.int32)
        self._counts = np.zeros(len(self.features), np.int64)
        for start in range(0, len(examples), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            feature_indices[batch] = self.features.searchsorted(features[batch])
            np.add.at(self._counts, feature_indices[batch], 1)
        order = feature_indices.argsort()
        del feature_indices
        self._starts = counts_to_offsets(self._counts)[:-1]
        self._examples = examples[order]

    def having(self, feature_idx: int) -> np.ndarray:
        """Return the indices of the examples that have the given feature."""
        return self._examples[self._starts[feature_idx] :][: self._counts[feature_idx]]

    def per_feature(
        self, values: np.ndarray, feature_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum per-example ``values`` by feature, optionally restricted to ``feature_indices``."""
        if feature_indices is None:
            values = values.astype(np.float32)
            feature_indices = np.arange(len(self.features))
        batch_ids = (
            counts_to_offsets(self._counts[feature_indices])[:-1] // _PAIRS_PER_BATCH
        )
        sums = []
        for batch in np.split(feature_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
            counts = self._counts[batch]
            examples = self._examples[concat_ranges(self._starts[batch], counts)]
            sums.append(
                np.add.reduceat(values[examples], counts_to_offsets(counts)[:-1])
            )
        return np.concatenate(sums)

    def per_example(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each example's features."""
        active = np.flatnonzero(weights)
        examples = self._examples[
            concat_ranges(self._starts[active], self._counts[active])
        ]
        return np.bincount(
            examples, np.repeat(weights[active], self._counts[active]), self._n_examples
        )


class LassoFit(NamedTuple):
    """Fitted weights for the dense columns and sparse features. Sparse weights are non-negative and mostly zero."""

    dense: np.ndarray
    sparse: np.ndarray

    def predict(self, columns: np.ndarray, incidence: IncidenceMatrix) -> np.ndarray:
        """Return each example's predicted probability."""
        return sigmoid(columns @ self.dense + incidence.per_example(self.sparse))


def fit_lasso(
    columns: np.ndarray,
    incidence: IncidenceMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> LassoFit:
    """Fit the dense ``columns`` and the sparse features on the examples in ``train_mask``, until convergence."""
    dense, sparse, margins = (
        np.zeros(columns.shape[1]),
        np.zeros(len(incidence.features)),
        np.zeros(len(labels)),
    )

    def compute_derivatives(
        examples: np.ndarray | slice = slice(None),
    ) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(margins[examples])
        mask = train_mask[examples]
        return mask * (labels[examples] - probs), mask * probs * (1 - probs)

    # Only consider features that are overrepresented among the positive examples by more than two standard errors.
    base_rate = (labels @ train_mask + 0.5) / (train_mask.sum() + 1)
    excess = incidence.per_feature(train_mask * (labels - base_rate))
    support = incidence.per_feature(train_mask)
    candidates = np.flatnonzero(
        excess > 2 * np.sqrt(support * base_rate * (1 - base_rate))
    )
    working_set = []
    while True:
        for _ in range(_SWEEPS_PER_PASS):
            for feature_idx in working_set:
                examples = incidence.having(feature_idx)
                residuals, curvature = compute_derivatives(examples)
                step = (residuals.sum() - penalty) / (curvature.sum() + 1e-9)
                step = max(min(step, 1.0), -1.0, -sparse[feature_idx])
                sparse[feature_idx] += step
                margins[examples] += step
            for col_idx, column in enumerate(columns.T):
                residuals, curvature = compute_derivatives()
                step = np.clip(
                    (residuals @ column - _RIDGE * dense[col_idx])
                    / (curvature @ column**2 + _RIDGE),
                    -1,
                    1,
                )
                dense[col_idx] += step
                margins += step * column
        gradients, curvatures = (
            incidence.per_feature(values, candidates)
            for values in compute_derivatives()
        )
        kkt_violations = np.where(
            sparse[candidates] > 0, abs(gradients - penalty), gradients - penalty
        )
        if not (
            np.append(
                kkt_violations, abs(compute_derivatives()[0] @ columns - _RIDGE * dense)
            )
            > _TOLERANCE
        ).any():
            return LassoFit(dense, sparse)
        is_eligible = (sparse[candidates] == 0) & (gradients > penalty)
        gains = ((gradients - penalty) ** 2 / (curvatures + 1))[is_eligible]
        max_new_features = max(_FEWEST_NEWCOMERS, np.count_nonzero(sparse) // 2)
        new_features = candidates[is_eligible][
            np.argsort(-gains, kind="stable")[:max_new_features]
        ]
        working_set = [*new_features, *np.flatnonzero(sparse)]
