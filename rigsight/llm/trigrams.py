"""Encode n-grams as integer keys, and serialize them into compact packets for shuffling to shards.

A frequent word has a positive id that occupies ``WORD_BITS`` bits, and an n-gram of such words concatenates
their ids. A shift therefore gives the context, a mask gives the suffix, and the keys compress well.
Any other word, and any n-gram containing one, is keyed by a hash with the sign bit set.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from rigsight.llm.words import (
    LETTERS,
    SYMBOLS,
    Tokens,
    counts_to_offsets,
    concat_ranges,
    mix64,
    iter_text_slices,
    utf8_bytes,
)

WORD_BITS = 21
LAST_WORD_MASK = (1 << WORD_BITS) - 1
START, END, FIRST_WORD = 1, 2, 3

# The context of a text's first word.
START_BIGRAM = START << WORD_BITS | START

# Shards are processed in at most this many passes, each of which frees its shuffle files before the next.
MAX_PASSES = 4

_HASHED_KEY_FLAG = -1 << 63
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_TEXT_BYTES_PER_BATCH = 4 << 20

# Sized so that the working arrays and the word lookup table fit in the CPU cache.
_TEXT_BYTES_IN_CACHE = 256 << 10
_WORD_SLOTS = 1 << 16

# Reducing modulo a large prime first lets every word of an n-gram affect its shard.
_PRIME = 1_000_000_007


def iter_large_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices sized for efficient packing. Memory is released after each, because workers are reused."""
    for batch in iter_text_slices(batches, _TEXT_BYTES_PER_BATCH):
        yield batch
        pa.default_memory_pool().release_unused()


def tokenize(texts: pa.Array) -> Tokens:
    """Split on whitespace only. Case and punctuation are preserved because they help identify low-quality text."""
    return Tokens(texts, LETTERS | SYMBOLS, fold_case=False)


class Vocabulary:
    """Maps frequent words to ids by rank. The most frequent are cached in a small table indexed by low hash bits."""

    def __init__(self, frequent_words: np.ndarray):
        self._index = pd.Index(frequent_words)
        slots, ranks = np.unique(
            frequent_words[: _WORD_SLOTS // 2] & (_WORD_SLOTS - 1), return_index=True
        )
        # An empty slot holds a sentinel hash that maps to a different slot, so it never matches.
        self._slots = np.repeat(~np.arange(_WORD_SLOTS), 2).reshape(-1, 2)
        self._slots[slots] = np.column_stack(
            [frequent_words[ranks], ranks + FIRST_WORD]
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the key of each hashed token."""
        cached_hashes, keys = self._slots.take(hashes & (_WORD_SLOTS - 1), axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        ranks = self._index.get_indexer(hashes[misses])
        keys[misses] = np.where(
            ranks < 0, hashes[misses] | _HASHED_KEY_FLAG, ranks + FIRST_WORD
        )
        return keys


def iter_padded_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, flat array of word keys, per-text offsets) for small batches of texts.

    Each text is padded with two start tokens and one end token.
    """
    starts = np.unique(
        utf8_bytes(texts)[1][:-1] // _TEXT_BYTES_IN_CACHE, return_index=True
    )[1]
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        tokens = tokenize(texts[start:stop])
        offsets = counts_to_offsets(tokens.counts + 3)
        words = np.full(offsets[-1], START, np.int64)
        words[concat_ranges(offsets[:-1] + 2, tokens.counts)] = vocabulary.keys(
            tokens.hashes().view(np.int64)
        )
        words[offsets[1:] - 1] = END
        yield start, words, offsets


def ngram_keys(ngrams: np.ndarray, *next_words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending ``next_words`` to ``ngrams``."""
    for words in next_words:
        hashed_idx = np.flatnonzero((ngrams | words) < 0)
        hashes = mix64(
            mix64(ngrams[hashed_idx].view(np.uint64)) * _HASH_MULTIPLIER
            + words[hashed_idx].view(np.uint64)
        )
        ngrams = ngrams << WORD_BITS | words
        ngrams[hashed_idx] = hashes.view(np.int64) | _HASHED_KEY_FLAG
    return ngrams


def decode_trigrams(ngrams: np.ndarray, fallback_words: np.ndarray) -> list[np.ndarray]:
    """Decode each trigram key into its three words, using ``fallback_words`` where the key is a hash."""
    return [
        np.where(
            ngrams < 0,
            fallback_words[i],
            ngrams >> (2 - i) * WORD_BITS & LAST_WORD_MASK,
        )
        for i in range(3)
    ]


def suffix_keys(ngrams: np.ndarray, fallback_words: np.ndarray) -> np.ndarray:
    """Return the key of each trigram's last two words, using ``fallback_words`` where the trigram key is a hash."""
    suffixes = ngrams & (1 << 2 * WORD_BITS) - 1
    hashed_idx = np.flatnonzero(ngrams < 0)
    suffixes[hashed_idx] = ngram_keys(*fallback_words[1:, hashed_idx])
    return suffixes


def get_shard_ids(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each unigram or bigram. Trigrams are sharded by their last two words."""
    # In NumPy, floor division by a constant is several times faster than modulo.
    reduced = ngrams - ngrams // _PRIME * _PRIME
    return reduced - reduced // n_shards * n_shards


def plan_passes(n_shards: int, n_cores: int) -> list[range]:
    """Return the shard range for each pass. A single pass is used if all shards can run concurrently."""
    pass_size = max(math.ceil(n_shards / MAX_PASSES), n_cores)
    pass_size = math.ceil(n_shards / math.ceil(n_shards / pass_size))
    return [
        range(start, min(start + pass_size, n_shards))
        for start in range(0, n_shards, pass_size)
    ]


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its indices in ascending order."""
    order = shards.astype(np.min_scalar_type(shards.max(initial=0))).argsort(
        kind="stable"
    )
    for indices in (
        np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
        if len(order)
        else ()
    ):
        yield int(shards[indices[0]]), indices


def sort_and_group_ngrams(
    ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, the indices that sort the input, and the group offsets in that order."""
    order = ngrams.argsort()
    sorted_ngrams = ngrams[order]
    is_boundary = np.ones(len(ngrams) + 1, bool)
    is_boundary[1:-1] = sorted_ngrams[1:] != sorted_ngrams[:-1]
    offsets = np.flatnonzero(is_boundary)
    return sorted_ngrams[offsets[:-1]], order, offsets


def sum_by_ngram(ngrams: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct n-grams, followed by the per-n-gram sums of each value column."""
    distinct, order, offsets = sort_and_group_ngrams(ngrams)
    return distinct, *(
        np.add.reduceat(column[order], offsets[:-1]) for column in values
    )


def _unsigned_dtype(n_bytes: int) -> np.dtype:
    return np.dtype(f"<u{1 << (n_bytes - 1).bit_length()}")


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress integer columns one byte plane at a time. Keys are delta-encoded, so sorted keys compress best."""
    widths, planes = [], []
    for column in np.diff(keys, prepend=0), *values:
        # Zigzag encoding leaves the upper byte planes of small magnitudes empty, so they can be omitted.
        column = np.asarray(column, np.int64)
        widths.append(
            max(int(column.max(initial=0)), ~int(column.min(initial=0))).bit_length()
            // 8
            + 1
        )
        itemsize = _unsigned_dtype(widths[-1]).itemsize
        zigzag = column.astype(f"<i{itemsize}")
        signs = zigzag >> 8 * itemsize - 1
        zigzag <<= 1
        zigzag ^= signs
        planes += [
            plane.copy()
            for plane in zigzag.view(np.uint8).reshape(-1, itemsize).T[: widths[-1]]
        ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(planes) * len(keys)
    )
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([len(widths), *widths]), *blocks, compressor.flush()])


def unpack(packet: bytes) -> np.ndarray:
    """Decode a packet from :func:`pack` into an array with one row per original column."""
    widths = list(packet[1 : 1 + packet[0]])
    planes = np.frombuffer(
        zstandard.decompress(packet[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.empty((len(widths), planes.shape[1]), np.int64)
    planes = iter(planes)
    for column, width in zip(columns, widths):
        zigzag = next(planes).astype(_unsigned_dtype(width))
        for i in range(1, width):
            zigzag.view(np.uint8)[i :: zigzag.itemsize] = next(planes)
        signs = -(zigzag & 1)
        zigzag >>= 1
        zigzag ^= signs
        column[:] = zigzag.view(f"<i{zigzag.itemsize}")
    columns[0].cumsum(out=columns[0])
    return columns
