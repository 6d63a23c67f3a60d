"""Latent semantic analysis of TF-IDF passages (Deerwester et al. 1990), using distributed randomised SVD.

The passage matrix ``A`` is never materialised. Each task computes its passages' contribution to ``A'A`` times
a random test matrix, Spark sums the partial products, and the Nystrom method (Tropp et al. 2017) recovers the
leading right singular vectors from the sum. That takes one pass over the texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rigsight.llm.words import (
    Tokens,
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from rigsight.workspace import task_count

# Words per block. Passages are sliding windows of two blocks, with a stride of one block.
BLOCK_WORDS = 16

_ROWS_PER_BATCH = 64
_STRIPES = 64


@dataclass(frozen=True)
class LatentSpaceSettings:
    """Randomised SVD settings. Each power iteration improves accuracy at the cost of one more pass."""

    rank: int = 120
    oversampling: int = 8
    power_iterations: int = 0
    seed: int = 42


class Passages:
    """Texts encoded as rows of term IDs. Out-of-vocabulary words and padding get the ID ``blank``.

    Each text spans two or more ``blocks``, with a padding block before and after it.
    """

    def __init__(self, texts: pa.Array, vocabulary: pd.Index):
        tokens = Tokens(texts)
        self.blank = len(vocabulary)
        n_blocks = np.maximum(-(-tokens.counts // BLOCK_WORDS), 2)
        block_offsets = counts_to_offsets(n_blocks + 1) + 1
        self.first_word = block_offsets[:-1] * BLOCK_WORDS
        self.n_words = tokens.counts
        self.terms = np.full(block_offsets[-1] * BLOCK_WORDS, self.blank)
        term_ids = vocabulary.get_indexer(tokens.hashes())
        self.terms[concat_ranges(self.first_word, tokens.counts)] = np.where(
            term_ids < 0, self.blank, term_ids
        )
        self.blocks = self.terms.reshape(-1, BLOCK_WORDS)
        self.starts = concat_ranges(block_offsets[:-1], n_blocks - 1)
        self.owners = np.repeat(np.arange(len(texts)), n_blocks - 1)

    def text(self, text_idx: int) -> np.ndarray:
        """Return the term IDs of one text."""
        return self.terms[self.first_word[text_idx] :][: self.n_words[text_idx]]

    def term_frequencies(self) -> np.ndarray:
        """Count the passages that contain each term. The last entry is the total number of passages."""
        terms = np.sort(
            np.hstack(
                [self.blocks[self.starts], self.blocks[self.starts + 1]], dtype=np.int32
            )
        )
        counts = np.bincount(
            terms[np.diff(terms, prepend=np.int32(-1)) > 0], minlength=self.blank + 1
        )
        counts[-1] = len(terms)
        return counts

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' term counts by a matrix with a row per term, and a zero row for ``blank``."""
        block_sums = sum_rows(term_matrix, self.blocks)
        return block_sums[self.starts] + block_sums[self.starts + 1]

    def transposed_times(self, passage_matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed term counts by a matrix with a row per passage."""
        block_sums = np.zeros((len(self.blocks), passage_matrix.shape[1]), np.float32)
        block_sums[self.starts] = passage_matrix
        block_sums[1:] += block_sums[:-1].copy()
        positions = np.flatnonzero(self.terms != self.blank)
        entries = np.sort(self.terms[positions] << 32 | positions // BLOCK_WORDS)
        # Arrange each term's block indices in fixed-width rows, padded with block 0, whose sum is zero.
        term_counts = np.bincount(entries >> 32, minlength=self.blank + 1)
        row_bounds = counts_to_offsets(term_counts // BLOCK_WORDS + 1)
        postings = np.zeros(row_bounds[-1] * BLOCK_WORDS, np.intp)
        postings[concat_ranges(row_bounds[:-1] * BLOCK_WORDS, term_counts)] = (
            entries & 0xFFFFFFFF
        )
        return np.add.reduceat(
            sum_rows(block_sums, postings.reshape(-1, BLOCK_WORDS)), row_bounds[:-1]
        )


def sum_rows(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each list of indices, in batches that fit in the CPU cache."""
    sums = np.empty((len(row_indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(sums), _ROWS_PER_BATCH):
        rows = matrix.take(row_indices[start : start + _ROWS_PER_BATCH].T, axis=0)
        np.add.reduce(rows, axis=0, out=sums[start : start + _ROWS_PER_BATCH])
    return sums


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, in place. Zero rows stay zero."""
    vectors /= np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-30))[
        :, None
    ]
    return vectors


def fit_latent_space(
    docs: DataFrame,
    focus_texts: pa.Array,
    vocabulary: pd.Index,
    settings: LatentSpaceSettings,
) -> np.ndarray:
    """Return the IDF-weighted latent vector of each term. A passage's vector is the sum over its words.

    The SVD covers every passage of ``docs`` and ``focus_texts``. Both sets get the same total weight,
    so the space distinguishes the few focus texts regardless of corpus size.
    """
    texts = docs.select("text").coalesce(task_count(docs.sparkSession))
    focus_passages = Passages(focus_texts, vocabulary)
    frequencies = (
        _sum_over_passages(texts, vocabulary, Passages.term_frequencies)
        + focus_passages.term_frequencies()
    )
    idf = np.log((1 + frequencies[-1]) / frequencies).astype(np.float32)[:, None]
    idf[-1] = 0

    basis = np.random.default_rng(settings.seed).standard_normal(
        (len(idf), settings.rank + settings.oversampling)
    )
    for _ in range(settings.power_iterations + 1):
        test_matrix = np.linalg.qr(basis).Q
        weighted_test_matrix = (idf * test_matrix).astype(np.float32)

        def gram_product(passages: Passages) -> np.ndarray:
            return passages.transposed_times(passages.times(weighted_test_matrix))

        corpus_sketch = (
            _sum_over_passages(texts, vocabulary, gram_product) / frequencies[-1]
        )
        basis = idf * (
            corpus_sketch
            + gram_product(focus_passages).astype(float) / len(focus_passages.starts)
        )

    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ basis)
    rank_mask = eigvals > 1e-6 * eigvals[-1]
    singular_vectors = np.linalg.svd(
        basis @ (eigvecs[:, rank_mask] / np.sqrt(eigvals[rank_mask])),
        full_matrices=False,
    ).U
    return (idf * singular_vectors[:, : settings.rank]).astype(np.float32)


def _sum_over_passages(
    texts: DataFrame, vocabulary: pd.Index, func: Callable[[Passages], np.ndarray]
) -> np.ndarray:
    """Sum ``func`` over all passages. Tasks split their partial sums into stripes, with one reducer per stripe."""
    shape = func(Passages(pa.array([""]), vocabulary)).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in iter_text_slices(batches, 2 << 20):
            total += func(Passages(batch["text"], vocabulary))
        if total.any():
            stripes = np.array_split(total.astype(np.float32).ravel(), _STRIPES)
            yield pa.record_batch(
                {
                    "stripe": range(_STRIPES),
                    "values": [stripe.tobytes() for stripe in stripes],
                }
            )

    def reduce_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += sum(
                np.frombuffer(values.as_buffer(), np.float32).astype(float)
                for values in batch["values"]
            )
        yield pa.record_batch(
            {"stripe": batch["stripe"][:1], "values": [total.tobytes()]}
        )

    schema = "stripe bigint, values binary"
    sums = (
        texts.mapInArrow(sum_partition, schema)
        .groupBy("stripe")
        .applyInArrow(reduce_stripe, schema)
    )
    buffer = b"".join(values for _, values in sorted(sums.collect()))
    return np.frombuffer(buffer).reshape(shape) if buffer else np.zeros(shape)
