"""Perplexity-based quality filtering with per-language thresholds, using a model trained on a reference corpus.

The model grows with the reference corpus, so it is sharded and the documents' n-grams are joined
to the shards. Four optimisations limit the size and skew of that join:

- The most frequent words and n-grams are broadcast, so the join has no hot keys.
- A Bloom filter of bounded size drops most n-grams that are not in the model.
- The remaining n-grams are shuffled as compressed packets, and each shard returns one sum per document.
- The shards are joined in a few passes, so only a subset of the packets is on disk at any time.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from rigsight.functions.numbers import literal
from rigsight.llm import trigrams
from rigsight.llm.corpus import (
    repartition_single_file,
    count_text_bytes,
    restore_original_columns,
    nest_original_columns,
)
from rigsight.llm.kneser_ney import MIN_SHARDS, WEIGHT_UNIT, TrigramModel
from rigsight.llm.trigrams import (
    LAST_WORD_MASK,
    START_BIGRAM,
    START,
    ngram_keys,
    pack,
    unpack,
)
from rigsight.llm.words import mix64
from rigsight.operators.groups import join_summary, summarize
from rigsight.operators.quantiles import nearest_rank, order_statistics
from rigsight.workspace import Scratch, store, temporary_broadcast

# Each join task merges shards up to this many n-grams, and holds the packets for about this much text.
# Merged shards are few and large, since each emits a partial sum per document. Salting provides the parallelism.
GRAMS_PER_SHARD = 1 << 22
TEXT_BYTES_PER_TASK = 128 << 20

# Broadcast n-grams above this share of the reference tokens. There are at most 1 / HOT_SHARE per n-gram order.
HOT_SHARE = 2.0**-20
_MIN_HOT_COUNT = 32

_FILTER_BITS = 1 << 28

# Sums computed map-side are routed to this placeholder shard, which has no n-grams.
_HOME_SHARD = -1

_DOCUMENT_KEY = "xxhash64(doc_id, text)"


def score_perplexity(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Add ``n_tokens`` and the per-token ``perplexity`` of the whole text, including its end marker.

    An empty text is scored on its end marker alone. A null text has no tokens and a null perplexity.
    """
    texts = docs.where("text IS NOT NULL").selectExpr(f"{_DOCUMENT_KEY} AS key", "text")
    with Scratch(docs.sparkSession) as scratch:
        partial_sums = reduce(DataFrame.union, _sum_in_passes(texts, model, scratch))
        # Duplicate rows share a key and scale both sums equally. Every pass counts all tokens.
        perplexity_expr = f"exp(-{literal(WEIGHT_UNIT)} * ((sum(weight) + {model.base_weight} * max(n_all)) / max(n_all)))"
        scores = store(
            summarize(
                partial_sums,
                ["key"],
                n_tokens="max(n_tokens)",
                perplexity=perplexity_expr,
            )
        )
    rows = nest_original_columns(docs, key=_DOCUMENT_KEY).join(
        scores.hint("shuffle_hash"), "key", "left"
    )
    return restore_original_columns(
        rows, n_tokens="coalesce(n_tokens, 0)", perplexity="perplexity"
    )


def flag_quality(
    docs: DataFrame, model: TrigramModel, quantile: float = 0.85
) -> DataFrame:
    """Add the :func:`score_perplexity` columns, the per-language ``threshold``, and a ``keep`` flag.

    The threshold is the exact ``quantile`` of the perplexities in that language, and documents at or
    below it are kept. Documents without a language share one threshold. Null texts are not kept.
    """
    rows = nest_original_columns(
        score_perplexity(docs, model),
        language="to_json(struct(lang))",
        perplexity="perplexity",
    )
    with Scratch(docs.sparkSession) as scratch:
        scores = scratch.store(rows.drop("original"))
        thresholds = store(
            order_statistics(
                scores,
                ["language"],
                "perplexity",
                {"threshold": nearest_rank(quantile)},
            )
        )
    keep_expr = "coalesce(perplexity <= threshold, false)"
    return restore_original_columns(
        join_summary(rows, thresholds, ["language"], "left"),
        threshold="threshold",
        keep=keep_expr,
    )


def _filter_bit_positions(grams: np.ndarray, n_bits: int) -> np.ndarray:
    return (mix64(grams.view(np.uint64)) & (n_bits - 1)).view(np.int64)


def _sum_in_passes(
    texts: DataFrame, model: TrigramModel, scratch: Scratch
) -> list[DataFrame]:
    """Run :func:`_join_to_shards` on one range of shards at a time, materialising the per-key sums of each pass."""
    spark = texts.sparkSession
    hot_threshold = max(HOT_SHARE * model.n_tokens, _MIN_HOT_COUNT)
    max_shard_size = model.weights.selectExpr("max(n_grams)").first()[0] or 1
    merge_factor = max(
        min(GRAMS_PER_SHARD // max_shard_size, model.n_shards // MIN_SHARDS), 1
    )
    n_merged = math.ceil(model.n_shards / merge_factor)
    # Replicate each shard across enough salt values to bound the packets per task. An input partition
    # uses a single salt, so a retry routes every n-gram the same way even if its row order changes.
    n_salts = count_text_bytes(texts) // (n_merged * TEXT_BYTES_PER_TASK) + 1
    partial_sums = []
    aggs = {
        "weight": "sum(weight)",
        "n_all": "sum(n_predicted)",
        "n_tokens": "max(n_predicted) - 1",
    }
    for merged_range in trigrams.plan_passes(
        n_merged, spark.sparkContext.defaultParallelism
    ):
        shards = range(model.n_shards)[
            merged_range.start * merge_factor : merged_range.stop * merge_factor
        ]
        weights = model.weights.where(f"shard BETWEEN {shards[0]} AND {shards[-1]}")
        weights = weights.selectExpr(f"shard - {shards[0]} AS shard", "grams")
        n_bits = 1 << max(
            min(16 * max_shard_size, _FILTER_BITS // 2 // len(shards)).bit_length(), 3
        )
        summaries = _collect_shard_summaries(
            weights, len(shards), n_bits, hot_threshold
        )
        with temporary_broadcast(
            spark, (model.hot_words, *summaries, model.n_shards, shards, merge_factor)
        ) as router_args:
            weights = weights.selectExpr(
                f"int(shard div {merge_factor}) AS shard", "grams"
            )
            shard_sums = _join_to_shards(
                texts, weights, router_args, len(merged_range), n_salts
            )
            partial_sums.append(scratch.store(summarize(shard_sums, ["key"], **aggs)))
    return partial_sums


def _collect_shard_summaries(
    weights: DataFrame, n_shards: int, n_bits: int, hot_threshold: float
) -> tuple[list[bytes], np.ndarray]:
    """Collect a bounded-size summary of each shard: a packet of its hot n-grams and a Bloom filter of the rest."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            grams, gram_weights, frequencies = unpack(row["grams"][0].as_py())
            is_hot = ((grams >= 0) & (grams <= LAST_WORD_MASK)) | (
                frequencies > hot_threshold
            )
            bitmap = np.zeros(n_bits, bool)
            bitmap[_filter_bit_positions(grams[~is_hot], n_bits)] = True
            bits = np.packbits(bitmap, bitorder="little").tobytes()
            yield pa.record_batch(
                {
                    "shard": row["shard"],
                    "hot": [pack(grams[is_hot], gram_weights[is_hot])],
                    "bits": [bits],
                }
            )

    hot_packets = []
    filters = np.zeros((n_shards, n_bits // 8), np.uint8)
    for shard, hot, bits in weights.mapInArrow(
        summarize_shards, "shard int, hot binary, bits binary"
    ).collect():
        hot_packets.append(hot)
        filters[shard] = np.frombuffer(bits, np.uint8)
    return hot_packets, filters


def _join_to_shards(
    texts: DataFrame,
    shards: DataFrame,
    router_args: Broadcast,
    n_shards: int,
    n_salts: int,
) -> DataFrame:
    """Return partial sums, by ``key``, of each text's ``weight`` in the shards and its length (``n_predicted``).

    ``shards`` holds merged shards, numbered from 0. ``router_args`` holds the arguments of :class:`_NgramRouter`.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = _NgramRouter(*router_args.value)
        salt = TaskContext.get().partitionId() % (n_salts * n_shards)
        for batch in trigrams.iter_large_slices(batches):
            shard_ids, owners, grams = zip(*router.packets(batch))
            tasks = [
                salt if shard == _HOME_SHARD else shard * n_salts + salt % n_salts
                for shard in shard_ids
            ]
            yield pa.record_batch(
                {"task": pa.array(tasks, pa.int32()), "owners": owners, "grams": grams}
            )

    def sum_weights(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        (model_grams, weights), sums = _merge_shards(shard_rows["grams"]), [
            np.empty((3, 0), np.int64)
        ]
        for owners, grams in zip(requests["owners"], requests["grams"]):
            sums.append(unpack(owners.as_py()))
            grams, owners, counts = unpack(grams.as_py())
            positions = model_grams[:-1].searchsorted(grams)
            np.add.at(
                sums[-1][1],
                owners,
                counts * weights[positions] * (model_grams[positions] == grams),
            )
        return pa.table(list(np.hstack(sums)), ["key", "weight", "n_predicted"])

    requests = repartition_single_file(texts).mapInArrow(
        build_requests, "task int, owners binary, grams binary"
    )
    replicas = shards.selectExpr(
        f"explode(sequence(shard * {n_salts}, (shard + 1) * {n_salts} - 1)) AS task",
        "grams",
    )
    # Over-partition so that few tasks hash to the same partition.
    requests, replicas = (
        side.repartition(4 * n_shards * n_salts, "task").groupBy("task")
        for side in (requests, replicas)
    )
    return requests.cogroup(replicas).applyInArrow(
        sum_weights, "key bigint, weight bigint, n_predicted bigint"
    )


def _merge_shards(shards: pa.ChunkedArray) -> np.ndarray:
    """Return the shards' n-grams in ascending order, with their weights."""
    entries = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(unpack(shard.as_py())[:2].copy() for shard in shards),
        ]
    )
    order = entries[0].argsort(kind="stable")
    for column in entries:
        column[:] = column[order]
    return entries


class _NgramRouter:
    """Sums the broadcast weights of a range of shards map-side, and routes the remaining n-grams to those shards."""

    def __init__(
        self,
        hot_words: np.ndarray,
        hot: list[bytes],
        filters: np.ndarray,
        n_shards: int,
        shards: range,
        merge_factor: int,
    ):
        self._vocabulary = trigrams.Vocabulary(hot_words)
        self._filters = filters
        self._n_shards = n_shards
        self._shards = shards
        self._width = merge_factor
        self._word_weights = np.zeros(len(hot_words) + trigrams.FIRST_WORD, np.int64)
        gram_entries = [np.empty((2, 0), np.int64)]
        for entries in map(unpack, hot):
            is_hot_word = (entries[0] >= 0) & (entries[0] <= LAST_WORD_MASK)
            np.add.at(self._word_weights, *entries[:, is_hot_word])
            gram_entries.append(entries[:, ~is_hot_word])
        hot_grams, self._hot_weights = np.hstack(gram_entries)
        self._hot_grams = pd.Index(hot_grams)

    def packets(self, batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield each merged shard's id, its document keys with partial sums, and its n-grams with document index and count."""
        keys, lookups = batch["key"].to_numpy(), []
        local_sums, n_predicted = np.zeros((2, len(keys)), np.int64)
        for first_doc, words, bounds in trigrams.iter_padded_words(
            batch["text"], self._vocabulary
        ):
            doc_indices = np.arange(first_doc, first_doc + len(bounds) - 1)
            n_predicted[doc_indices] = np.diff(bounds) - 2
            # Hashed words are clipped to 0, which has no weight. The start markers count once, for the first prediction.
            weights = self._word_weights.take(words, mode="clip")
            local_sums[doc_indices] = (
                np.add.reduceat(weights, bounds[:-1]) - self._word_weights[START]
            )
            for grams, shards, positions in self._own_grams(words, bounds):
                owners = np.repeat(doc_indices, np.diff(positions.searchsorted(bounds)))
                lookups.append(self._settle(grams, shards, owners, local_sums))
        grams, shards, owners = map(np.concatenate, zip(*lookups))
        yield _HOME_SHARD, pack(keys, local_sums, n_predicted), pack(
            *np.empty((3, 0), np.int64)
        )

        unique_grams, gram_indices = np.unique(grams, return_inverse=True)
        merged_shards = np.empty_like(unique_grams)
        merged_shards[gram_indices] = shards // self._width
        gram_doc_pairs, counts = np.unique(
            gram_indices * len(keys) + owners, return_counts=True
        )
        gram_indices, owners = np.divmod(gram_doc_pairs, len(keys))
        for shard, indices in trigrams.group_indices_by_shard(
            merged_shards[gram_indices]
        ):
            doc_codes, unique_docs = pd.factorize(owners[indices])
            zeros = np.zeros_like(unique_docs)
            yield shard, pack(keys[unique_docs], zeros, zeros), pack(
                unique_grams[gram_indices[indices]], doc_codes, counts[indices]
            )

    def _own_grams(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield these shards' trigrams, bigrams, hashed words and start bigrams, with shard ids and ascending positions."""
        bigrams = ngram_keys(words[1:-1], words[2:])
        indices, shards = self._locate(bigrams)
        is_predicted = words[2:][indices] != START
        indices = indices[is_predicted]
        shards = shards[is_predicted]
        yield ngram_keys(
            words[indices], words[1:][indices], words[2:][indices]
        ), shards, indices
        yield bigrams[indices], shards, indices
        rare_positions = np.flatnonzero(words < 0)
        for grams, positions in (words[rare_positions], rare_positions), (
            np.full(len(bounds) - 1, START_BIGRAM),
            bounds[:-1],
        ):
            indices, shards = self._locate(grams)
            yield grams[indices], shards, positions[indices]

    def _locate(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the words or bigrams in this shard range, and their shard ids relative to its start."""
        shards = trigrams.get_shard_ids(grams, self._n_shards) - self._shards.start
        indices = np.flatnonzero((shards >= 0) & (shards < len(self._shards)))
        return indices, shards[indices]

    def _settle(
        self,
        grams: np.ndarray,
        shards: np.ndarray,
        owners: np.ndarray,
        local_sums: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Add hot n-gram weights to their documents' sums, and return the other n-grams that pass the Bloom filter."""
        hot_indices = self._hot_grams.get_indexer(grams)
        hits = np.flatnonzero(hot_indices >= 0)
        np.add.at(local_sums, owners[hits], self._hot_weights[hot_indices[hits]])
        bit_positions = _filter_bit_positions(grams, 8 * self._filters.shape[1])
        filter_bytes = self._filters.take(
            shards * self._filters.shape[1] + (bit_positions >> 3)
        )
        passes_filter = filter_bytes >> (bit_positions.astype(np.uint8) & 7) & 1
        lookup_indices = np.flatnonzero(passes_filter.view(bool) & (hot_indices < 0))
        return grams[lookup_indices], shards[lookup_indices], owners[lookup_indices]
