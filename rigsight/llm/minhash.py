"""MinHash signatures as paths in an LSH Forest (Bawa et al. 2005), and similarity search within one tile of texts.

A path has eight one-byte digits, each from its own permutation, packed into one integer. A
sorted array of paths acts as a prefix trie: the texts under any node are contiguous.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from rigsight.llm.words import Tokens, counts_to_offsets, concat_ranges, mix64

TRIE_DEPTH = 8

_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    ``target_recall`` is the probability of finding a pair exactly at the threshold. Recall rises
    quickly above that: with these defaults, one pair in five million is missed at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    seed: int = 42

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length the search needs to meet the target recall for any input."""
        for prefix_length in range(TRIE_DEPTH, 0, -1):
            if self.recall(prefix_length) >= self.target_recall:
                return prefix_length
        raise ValueError("The target recall needs more trees at this threshold.")


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. Non-empty texts shorter than ``shingle_size`` yield one."""
    tokens = Tokens(texts)
    starts = counts_to_offsets(np.maximum(tokens.counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], tokens.counts)] = tokens.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(tokens.counts - shingle_size + 1, tokens.counts > 0)
    return mix64(hashes[concat_ranges(starts[:-1], counts)]), counts


def compute_trie_paths(
    shingles: np.ndarray, counts: np.ndarray, settings: JoinSettings
) -> np.ndarray:
    """Return each text's path in each tree. Paths of texts without shingles are placeholders and should be ignored."""
    multipliers = np.random.default_rng(settings.seed).integers(
        1 << 32, size=settings.trees * TRIE_DEPTH, dtype=np.uint32
    )
    values = shingles.astype(np.uint32) | 1
    starts = counts_to_offsets(counts)[:-1][counts > 0]
    permuted = np.empty_like(values)
    minhashes = np.empty((len(multipliers), len(starts)), np.uint32)
    for multiplier, row in zip(multipliers | 1, minhashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    digits = np.zeros((len(counts), len(multipliers)), np.uint8)
    digits[counts > 0] = mix64(minhashes.astype(np.uint64)).T >> 56
    return digits.view("<i8")


def find_candidate_pairs(
    paths: np.ndarray, left: np.ndarray, right: np.ndarray, settings: JoinSettings
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``left`` and ``right`` texts that share a prefix in any trie.

    The search starts at the leaves and shortens the prefix in all tries together. It stops as soon
    as the target recall is met, or earlier if every pair is already a candidate.
    """
    paths = paths.view(np.uint64).T
    order = paths.argsort(axis=1)
    tries = np.take_along_axis(paths, order, axis=1)
    nodes = np.empty(tries.shape, np.min_scalar_type(tries.shape[1]))
    for prefix_length in range(TRIE_DEPTH, 0, -1):
        prefixes = tries >> 8 * (TRIE_DEPTH - prefix_length)
        np.put_along_axis(
            nodes,
            order,
            (np.diff(prefixes, prepend=prefixes[:, :1]) > 0).cumsum(axis=1),
            axis=1,
        )
        is_candidate = (nodes[:, left, None] == nodes[:, None, right]).any(axis=0)
        if (
            is_candidate.all()
            or settings.recall(prefix_length) >= settings.target_recall
        ):
            break
    return is_candidate


def jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities of ``left`` and ``right`` texts. Every text must contain words."""
    shingles, counts = hash_shingles(texts, shingle_size)
    codes = np.sort(
        pd.factorize(shingles)[0] * len(texts)
        + np.repeat(np.arange(len(texts)), counts)
    )
    columns, rows = np.divmod(codes[np.diff(codes, prepend=-1) > 0], len(texts))
    sizes = np.bincount(rows, minlength=len(texts))

    # Shingles unique to one text are in no intersection, and those common to all texts are in every intersection,
    # so both can be left out of the matrix product.
    doc_frequencies = np.bincount(columns)
    intersections = np.full(
        (len(left), len(right)), np.count_nonzero(doc_frequencies == len(texts)), float
    )
    is_informative = (doc_frequencies > 1) & (doc_frequencies < len(texts))
    rows = rows[is_informative[columns]]
    columns = (is_informative.cumsum() - 1)[columns[is_informative[columns]]]
    for start in range(0, is_informative.sum(), _COLUMNS_PER_BATCH):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(texts), columns[entries][-1] - start + 1), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
