"""Estimate an interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998) from a full corpus.

With ``c`` the count of a trigram, or the continuation count (distinct preceding words) of a lower-order n-gram::

    p(word | context) = (c - discount(c)) / total(context) + backoff(context) * p(word | shorter context)

Each order has three discounts, for counts of 1, 2 and 3+. The backoff is the discounted probability mass,
and unigrams back off to the uniform distribution.

The model is stored in additive form (Heafield et al. 2012). An n-gram's *weight* is its log probability
gain over backing off, plus its own log backoff as a context. The log probability of a text is the sum
of the weights of its n-grams, so scoring needs one join and no ordering.

Most n-grams occur once, so one row per n-gram would take many times the space of the text. They are therefore
shuffled and stored as packed binary arrays (packets): counted in shards keyed by their last two words,
aggregated by context, and joined to those aggregates.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rigsight.llm import trigrams
from rigsight.llm.trigrams import (
    START_BIGRAM,
    START,
    ngram_keys,
    pack,
    sort_and_group_ngrams,
    sum_by_ngram,
    unpack,
)
from rigsight.operators.groups import summarize
from rigsight.workspace import Scratch, store, temporary_broadcast

# Target number of trigram occurrences per counting task.
TOKENS_PER_SHARD = 1 << 20
MIN_SHARDS = 8

# At most this many words are broadcast and get compact keys. The rest are keyed by hash, with the same probabilities.
HOT_WORDS = 1 << 20

# Weights are fixed-point integers in units of this many nats, so their sums don't depend on summation order.
WEIGHT_UNIT = 2.0**-20

# Conventional discounts, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Aggregates per unigram or bigram key. As a context: the total count of its n-grams, the total count of the pruned
# ones, and the number of retained n-grams with counts of 1, 2 and 3+. Then, for unigrams only, the continuation count.
_N_SUMS = 6
_TOTAL, _PRUNED, _ONCE, _TWICE, _OFTEN, _WORD_COUNT = range(_N_SUMS)

# Count-of-counts (frequency spectrum): for each order from 1, the number of n-grams with counts of 1, 2, 3, 4 and 5+.
_COUNT_OF_COUNTS_SHAPE = (3, 5)

_PACKET_COLUMNS = (
    "shard int, part string, sender int, packet binary, spectrum array<bigint>"
)
_PACKET_SCHEMA = pa.schema(
    dict(
        shard=pa.int32(),
        part=pa.string(),
        sender=pa.int32(),
        packet=pa.binary(),
        spectrum=pa.list_(pa.int64()),
    )
)


@dataclass(frozen=True)
class ModelSettings:
    """Pruning settings. Bigrams and trigrams seen fewer than ``min_count`` times are pruned (none by default).

    Pruned n-grams still count towards every total and discount, and their mass goes to the backoff.
    Unigrams are never pruned.
    """

    min_count: int = 1


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model: the ``hot_words`` hashes by frequency rank, the n-gram weights and the empty-context weight.

    ``weights`` has one row per non-empty ``shard``. Its ``n_grams`` keys, weights and frequencies
    are packed in ``grams``.
    """

    hot_words: np.ndarray
    weights: DataFrame
    n_tokens: int
    n_shards: int
    base_weight: int


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    discounts = tuple(
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def fit_trigram_model(
    trusted_docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> TrigramModel:
    """Fit the model on all non-null ``text`` values. If there are none, it gives every text the same perplexity."""
    spark = trusted_docs.sparkSession
    texts = trusted_docs.select("text").dropna()
    hot_words, n_words, n_tokens = _rank_words(texts)
    n_shards = max(n_tokens // TOKENS_PER_SHARD + 1, MIN_SHARDS)
    with Scratch(spark) as scratch:
        with temporary_broadcast(spark, hot_words) as hot_words_broadcast:
            counts = scratch.store(_count(texts, hot_words_broadcast, n_shards))
        packets = counts.union(
            scratch.store(_sum_contexts(counts, n_shards, settings.min_count))
        )
        # The possible outcomes are the known words, an unknown word and end of text.
        estimator = _WeightEstimator(
            _sum_count_of_counts(packets), n_words + 2, n_shards, settings.min_count
        )
        weights = []
        for shards in trigrams.plan_passes(
            n_shards, spark.sparkContext.defaultParallelism
        ):
            pass_df = packets.filter(f"shard BETWEEN {shards[0]} AND {shards[-1]}")
            weights_df = _map_shards(
                pass_df,
                len(shards),
                estimator.weigh,
                "shard int, n_grams bigint, grams binary",
            )
            weights.append(store(weights_df))
    return TrigramModel(
        hot_words,
        reduce(DataFrame.union, weights),
        n_tokens,
        n_shards,
        estimator.base_weight,
    )


def _rank_words(texts: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return the hot words by descending frequency, the full vocabulary size and the token count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in trigrams.iter_large_slices(batches):
            word_counts = pc.value_counts(
                trigrams.tokenize(batch["text"]).hashes().view(np.int64)
            )
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    with Scratch(texts.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(count_words, "word bigint, count bigint")
        counts = scratch.store(summarize(partial_counts, ["word"], count="sum(count)"))
        # Safe to collect: there are at most about sqrt(2 * tokens) distinct counts.
        spectrum = sorted(
            summarize(counts, ["count"], n_words="count(*)").collect(), reverse=True
        )
        n_words, cutoff = 0, 0
        for count, n_with_count in spectrum:
            n_words += n_with_count
            if n_words > HOT_WORDS:
                cutoff = max(cutoff, count)
        hot = (
            counts.filter(f"count > {cutoff}")
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        return hot["word"].to_numpy(), n_words, sum(math.prod(row) for row in spectrum)


def _map_shards(
    packets: DataFrame, n_shards: int, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard's ID and rows, with one task per shard. Shard IDs must be consecutive."""
    grouped = packets.repartitionById(n_shards, "shard").groupBy("shard")
    return grouped.applyInArrow(lambda key, rows: func(key[0].as_py(), rows), schema)


def _count_of_counts(counts_by_order: Mapping[int, np.ndarray]) -> np.ndarray:
    spectrum = np.zeros(_COUNT_OF_COUNTS_SHAPE, np.int64)
    max_count = _COUNT_OF_COUNTS_SHAPE[1]
    for order, counts in counts_by_order.items():
        spectrum[order - 1] = np.bincount(
            np.minimum(counts, max_count), minlength=max_count + 1
        )[1:]
    return spectrum.ravel()


def _sum_count_of_counts(packets: DataFrame) -> np.ndarray:
    spectrum = np.zeros(_COUNT_OF_COUNTS_SHAPE, np.int64)
    for pos, n in summarize(
        packets.selectExpr("posexplode(spectrum)"), ["pos"], n="sum(col)"
    ).collect():
        spectrum.flat[pos] = n
    return spectrum


def _count(texts: DataFrame, hot_words: Broadcast, n_shards: int) -> DataFrame:
    """Count trigrams, sharded by their last two words. Each non-empty shard emits one 'counts' packet.

    Words are stored explicitly only for trigrams with a hashed key, since other keys already encode them.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = trigrams.Vocabulary(hot_words.value)
        for batch in trigrams.iter_large_slices(batches):
            tokens = np.concatenate(
                [
                    padded
                    for _, padded, _ in trigrams.iter_padded_words(
                        batch["text"], vocabulary
                    )
                ]
            )
            starts = np.flatnonzero(tokens[2:] != START)
            keys, sort_order, bounds = sort_and_group_ngrams(
                ngram_keys(tokens[:-2], tokens[1:-1], tokens[2:])[starts]
            )
            counts, words, hashed = (
                np.diff(bounds),
                np.zeros((3, len(keys)), np.int64),
                np.flatnonzero(keys < 0),
            )
            words[:, hashed] = tokens[
                starts[sort_order[bounds[hashed]]] + np.arange(3)[:, None]
            ]
            by_shard = dict(
                trigrams.group_indices_by_shard(
                    trigrams.get_shard_ids(trigrams.suffix_keys(keys, words), n_shards)
                )
            )
            packets = [
                pack(keys[idx], counts[idx], *words.take(idx, axis=1))
                for idx in by_shard.values()
            ]
            yield pa.record_batch(
                {"shard": pa.array(list(by_shard), pa.int32()), "packet": packets}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        words = np.empty((3, 0), np.int64)
        for batch in batches:
            shard = batch["shard"][0].as_py()
            rows = np.hstack(
                [
                    np.vstack([keys, counts, words]),
                    *map(unpack, batch["packet"].to_pylist()),
                ]
            )
            keys, counts = sum_by_ngram(rows[0], rows[1])
            words = np.zeros((3, len(keys)), np.int64)
            hashed = rows[:, rows[0] < 0]
            words[:, keys.searchsorted(hashed[0])] = hashed[2:]
            del rows, hashed
        if shard is not None:
            continuation_counts = np.unique(
                trigrams.suffix_keys(keys, words), return_counts=True
            )[1]
            packet = pack(keys, counts, *words)
            spectrum = _count_of_counts({2: continuation_counts, 3: counts})
            row = dict(shard=shard, part="counts", packet=packet, spectrum=spectrum)
            yield pa.RecordBatch.from_pylist([row], _PACKET_SCHEMA)

    packets = texts.mapInArrow(emit_partial_counts, "shard int, packet binary")
    return packets.repartitionById(n_shards, "shard").mapInArrow(
        merge_counts, _PACKET_COLUMNS
    )


class _ShardNgrams(NamedTuple):
    """A shard's n-grams of one order. ``contexts`` and ``suffixes`` hold indices, not keys."""

    keys: np.ndarray
    counts: np.ndarray
    frequencies: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


def _read_counts(packet: bytes) -> tuple[np.ndarray, dict[int, _ShardNgrams]]:
    """Decode a 'counts' packet into the shard's sorted lookup keys and its bigrams and trigrams.

    The lookup keys are the unigrams and bigrams whose sums the shard needs. Trigram suffixes index
    into the bigrams. All other indices refer to the lookup keys.
    """
    keys, counts, *words = map(np.copy, unpack(packet))
    first, middle, last = trigrams.decode_trigrams(keys, words)
    del words
    bigrams, sort_order, bounds = sort_and_group_ngrams(ngram_keys(middle, last))
    unique_idx = sort_order[bounds[:-1]]
    continuation_counts = np.diff(bounds)
    suffixes = np.empty_like(sort_order)
    suffixes[sort_order] = np.repeat(np.arange(len(bigrams)), continuation_counts)
    del sort_order, bounds
    frequencies = np.bincount(suffixes, counts).astype(np.int64)
    lookup_keys = np.concatenate(
        [middle[unique_idx], last[unique_idx], ngram_keys(first, middle)]
    )
    del first, middle, last
    lookup_keys, positions = np.unique(lookup_keys, return_inverse=True)
    middle, last, contexts = np.split(positions, [len(bigrams), 2 * len(bigrams)])
    return lookup_keys, {
        2: _ShardNgrams(bigrams, continuation_counts, frequencies, middle, last),
        3: _ShardNgrams(keys, counts, counts, contexts, suffixes),
    }


def _sum_contexts(counts: DataFrame, n_shards: int, min_count: int) -> DataFrame:
    """Merge the partial sums for each unigram and bigram key on the shard that owns it. A shard sends each key once.

    'own' packets keep the keys and their sums on the owning shard. 'answer' packets return the sums to
    each requesting shard, in the order in which it sent the keys.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, packet in zip(batch["shard"].to_pylist(), batch["packet"]):
                lookup_keys, sums = _partial_sums(packet.as_py(), min_count)
                by_shard = trigrams.group_indices_by_shard(
                    trigrams.get_shard_ids(lookup_keys, n_shards)
                )
                packets = {
                    shard: pack(lookup_keys[idx], *sums.take(idx, axis=1))
                    for shard, idx in by_shard
                }
                rows = [
                    dict(shard=shard, sender=sender, packet=packet)
                    for shard, packet in packets.items()
                ]
                del lookup_keys, sums
                yield pa.RecordBatch.from_pylist(rows, _PACKET_SCHEMA)

    def merge_sums(shard: int, received: pa.Table) -> pa.Table:
        partials = [unpack(packet.as_py()) for packet in received["packet"]]
        keys, positions = np.unique(
            np.concatenate([columns[0] for columns in partials]), return_inverse=True
        )
        positions = np.split(
            positions,
            np.cumsum([columns.shape[1] for columns in partials[:-1]], dtype=int),
        )
        sums = np.zeros((_N_SUMS, len(keys)), np.int64)
        for idx, columns in zip(positions, partials):
            for total, column in zip(sums, columns[1:]):
                np.add.at(total, idx, column)
        rows = [
            dict(
                shard=shard,
                part="own",
                packet=pack(keys, *sums),
                spectrum=_count_of_counts({1: sums[_WORD_COUNT]}),
            )
        ]
        for sender, idx in zip(received["sender"].to_pylist(), positions):
            response = pack(np.zeros_like(idx), *sums.take(idx, axis=1))
            rows.append(
                dict(shard=sender, part="answer", sender=shard, packet=response)
            )
        return pa.Table.from_pylist(rows, _PACKET_SCHEMA)

    return _map_shards(
        counts.mapInArrow(emit_partial_sums, _PACKET_COLUMNS),
        n_shards,
        merge_sums,
        _PACKET_COLUMNS,
    )


def _partial_sums(packet: bytes, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's lookup keys and its partial sums for those keys."""
    lookup_keys, ngrams_by_order = _read_counts(packet)
    sums = np.zeros((_N_SUMS, len(lookup_keys)), np.int64)
    np.add.at(sums[_WORD_COUNT], ngrams_by_order[2].suffixes, 1)
    for ngrams in ngrams_by_order.values():
        is_pruned = ngrams.frequencies < min_count
        count_buckets = np.minimum(ngrams.counts, 3)
        np.add.at(sums[_TOTAL], ngrams.contexts, ngrams.counts)
        np.add.at(sums[_PRUNED], ngrams.contexts[is_pruned], ngrams.counts[is_pruned])
        for bucket, row in enumerate((_ONCE, _TWICE, _OFTEN), 1):
            np.add.at(
                sums[row], ngrams.contexts[(count_buckets == bucket) & ~is_pruned], 1
            )
    return lookup_keys, sums


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / WEIGHT_UNIT).astype(np.int64)


class _WeightEstimator:
    """Computes the keys, weights and frequencies of a shard's n-grams from its counts and sums."""

    def __init__(
        self, spectrum: np.ndarray, n_outcomes: int, n_shards: int, min_count: int
    ):
        self._n_shards = n_shards
        self._min_count = min_count
        self._uniform = 1 / n_outcomes
        self._discounts = {
            order: np.array(
                [0, *estimate_discounts(dict(enumerate(count_of_counts, 1)))]
            )
            for order, count_of_counts in enumerate(spectrum.tolist(), 1)
        }
        # Unigram continuation counts sum to the number of distinct bigrams.
        total = spectrum[1].sum()
        backoff_mass = spectrum[0] @ self._discounts[1][[1, 2, 3, 3, 3]]
        self._empty_context = total, (backoff_mass / total if total else 1.0)
        # The empty context applies to every prediction, so its weight includes the uniform log probability.
        self.base_weight = int(
            _to_fixed_point(np.log([self._empty_context[1], self._uniform])).sum()
        )

    def weigh(self, shard: int, packets: pa.Table) -> pa.Table:
        """Compute the shard's row of the model's weights table."""
        parts = {"counts": [], "answer": [], "own": []}
        for row in packets.sort_by("sender").to_pylist():
            parts[row["part"]].append(row["packet"])
        entries = [self._words_and_contexts(packet) for packet in parts["own"]]
        for packet in parts["counts"]:
            entries += self._longer_grams(packet, parts["answer"])
        entries = list(map(np.concatenate, zip(*entries)))
        columns = sum_by_ngram(*entries)
        del entries
        row = {
            "shard": pa.array([shard], pa.int32()),
            "n_grams": [len(columns[0])],
            "grams": [pack(*columns)],
        }
        return pa.table(row)

    def _words_and_contexts(self, packet: bytes) -> tuple[np.ndarray, ...]:
        columns = unpack(packet)
        keys, sums = columns[0], columns[1:]
        weights = self._words(sums)[1] + _to_fixed_point(
            np.log(self._backoffs(keys, sums))
        )
        # All other bigrams get their frequency in _longer_grams.
        frequencies = np.maximum(sums[_TOTAL], sums[_WORD_COUNT]) * (
            self._is_word(keys, sums) | (keys == START_BIGRAM)
        )
        return tuple(column[weights != 0] for column in (keys, weights, frequencies))

    def _longer_grams(
        self, packet: bytes, responses: list[bytes]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        lookup_keys, ngrams_by_order = _read_counts(packet)
        sums = np.empty((_N_SUMS, len(lookup_keys)), np.int64)
        for (_, idx), response in zip(
            trigrams.group_indices_by_shard(
                trigrams.get_shard_ids(lookup_keys, self._n_shards)
            ),
            responses,
            strict=True,
        ):
            for row, column in enumerate(unpack(response)[1:]):
                sums[row][idx] = column
        backoffs = self._backoffs(lookup_keys, sums)
        lower_probs = self._words(sums)[0]
        totals = sums[_TOTAL].copy()
        del lookup_keys, sums
        for order, ngrams in ngrams_by_order.items():
            context_stats = totals[ngrams.contexts], backoffs[ngrams.contexts]
            lower_probs, weights = self._interpolate(
                order, ngrams.counts, *context_stats, lower_probs[ngrams.suffixes]
            )
            is_retained = ngrams.frequencies >= self._min_count
            yield ngrams.keys[is_retained], weights[is_retained], ngrams.frequencies[
                is_retained
            ]

    @staticmethod
    def _is_word(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return (sums[_WORD_COUNT] > 0) | (keys == START)

    def _backoffs(self, keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the fraction of each context's mass passed to the lower order, or 1 if no word follows the key."""
        mass_by_order = (
            sum(d * n for d, n in zip(self._discounts[order][1:], sums[_ONCE:]))
            for order in (2, 3)
        )
        backoff_mass = sums[_PRUNED] + np.where(
            self._is_word(keys, sums), *mass_by_order
        )
        return np.divide(
            backoff_mass, sums[_TOTAL], out=np.ones(len(keys)), where=sums[_TOTAL] > 0
        )

    def _words(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._interpolate(
            1, sums[_WORD_COUNT], *self._empty_context, self._uniform
        )

    def _interpolate(
        self, order: int, counts: np.ndarray, totals, backoffs, lower_probs
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interpolated n-gram probabilities and their fixed-point log gains over backing off."""
        discounted = (counts - self._discounts[order][np.minimum(counts, 3)]) / totals
        backed_off = backoffs * lower_probs
        return discounted + backed_off, _to_fixed_point(
            np.log1p(discounted / backed_off)
        )
