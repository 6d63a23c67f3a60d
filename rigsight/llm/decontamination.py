"""Detect verbatim and paraphrased benchmark items in a corpus.

Every document passage is compared with every benchmark passage by cosine similarity in a latent
semantic space. Candidates are then verified by the word-level longest common subsequence (LCS)
within a short window of the document and, if that is inconclusive, by searching for the item's answer.
Exact n-gram matches are looked up separately, so they are found regardless of cosine similarity.
Words are case-insensitive sequences of letters and digits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rigsight.llm.corpus import (
    TEXT_DIGEST,
    repartition_single_file,
    restore_original_columns,
    nest_original_columns,
)
from rigsight.llm.latent import (
    BLOCK_WORDS,
    Passages,
    LatentSpaceSettings,
    fit_latent_space,
    sum_rows,
    normalize_rows,
)
from rigsight.llm.words import Tokens, concat_ranges, mix64, iter_text_slices
from rigsight.operators.groups import join_summary, summarize
from rigsight.workspace import store

# Bytes of benchmark text to search for at a time. Each chunk gets its own latent space and corpus scans.
PORTION_BYTES = 256 << 10

_PASSAGE_WORDS = 2 * BLOCK_WORDS
_COSINES_PER_BATCH = 1 << 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_LEAK_COLUMNS = "digest binary, item_id bigint, near_word bigint, cosine double, overlap double, answer_found boolean"


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for deciding whether a document contains a passage of a benchmark item.

    Overlap is the fraction of the passage's words that appear in order in a window 1.5 times its length.
    Reaching ``copy_overlap``, or an LCS of ``decisive_words``, confirms a leak. A lower overlap of at least
    ``paraphrase_overlap`` also requires the answer in the document. A missing answer defaults to the item's
    last ``answer_words`` words.
    An exact match of ``quote_words`` consecutive words, or of an entire shorter item, also confirms a leak.
    Phrases shorter than ``min_words`` can match by chance, so such an item counts only if it matches
    in full and the document also contains its explicit benchmark answer.
    """

    space: LatentSpaceSettings = LatentSpaceSettings()
    min_cosine: float = 0.5
    copy_overlap: float = 0.75
    decisive_words: int = 18
    paraphrase_overlap: float = 0.5
    answer_words: int = 4
    min_words: int = 8
    quote_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.quote_words <= BLOCK_WORDS + 1:
            raise ValueError(
                f"quote_words must be from 1 to {BLOCK_WORDS + 1}, so that every quote fits a passage."
            )


def common_subsequence_lengths(match_masks: np.ndarray) -> np.ndarray:
    """Compute LCS lengths for a batch of sequence pairs with a bit-parallel algorithm (Crochemore et al. 2001).

    Bit ``j`` of ``match_masks[..., i]`` is set if word ``i`` of one sequence equals word ``j`` of the other.
    """
    unmatched = ~np.zeros(match_masks.shape[:-1], match_masks.dtype)
    for mask in np.moveaxis(match_masks, -1, 0):
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    return np.bitwise_count(~unmatched)


class _NgramIndex:
    """Inverted index of the n-grams of length ``n_words`` in the selected benchmark passages."""

    def __init__(self, terms: np.ndarray, passage_indices: np.ndarray, n_words: int):
        rows, offsets = np.nonzero(terms[passage_indices, n_words - 1 :] >= 0)
        hashes = _hash_ngrams(terms[passage_indices], n_words)[rows, offsets]
        order = hashes.argsort()
        unique_hashes, self._starts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._runs = pd.Index(unique_hashes)
        self._sought = passage_indices[rows[order]]
        self._n_words = n_words

    def find(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of an enclosing passage and the n-gram id for each exact match, in text order."""
        ngram_ids = self._runs.get_indexer(_hash_ngrams(passages.terms, self._n_words))
        positions = np.flatnonzero(ngram_ids >= 0)
        return (
            passages.starts.searchsorted(positions // BLOCK_WORDS, "right") - 1,
            ngram_ids[positions],
        )

    def pairs(
        self, passage_idx: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each matched document passage with every benchmark passage that contains the same n-gram."""
        return (
            np.repeat(passage_idx, self._counts[ngram_ids]),
            self._sought[
                concat_ranges(self._starts[ngram_ids], self._counts[ngram_ids])
            ],
        )


def _hash_ngrams(terms: np.ndarray, n_words: int) -> np.ndarray:
    """Hash each n-gram of terms along the last axis."""
    term_hashes = mix64((terms + 1).astype(np.uint64))
    n_ngrams = terms.shape[-1] - n_words + 1
    hashes = term_hashes[..., :n_ngrams].copy()
    for offset in range(1, n_words):
        hashes *= _HASH_MULTIPLIER
        hashes += term_hashes[..., offset : offset + n_ngrams]
    return hashes


class _PassageSearcher:
    """Searches documents for leaks, using the passages of one benchmark chunk as queries."""

    def __init__(self, docs: DataFrame, items: pa.Table, settings: LeakSettings):
        texts = items["text"].combine_chunks()
        answers = items["answer"].combine_chunks()
        benchmark_texts = pa.concat_arrays([texts, answers.drop_null()])
        self._settings = settings
        self._vocabulary = pd.Index(np.unique(Tokens(benchmark_texts).hashes()))
        self._term_vectors = fit_latent_space(
            docs, benchmark_texts, self._vocabulary, settings.space
        )

        queries = Passages(texts, self._vocabulary)
        answer_passages = Passages(answers, self._vocabulary)
        self._item_ids = items["item_id"].combine_chunks()
        self._item_of = queries.owners
        self._answers = [
            (
                answer_passages.text(item)
                if answer_passages.n_words[item]
                else queries.text(item)[-settings.answer_words :]
            )
            for item in range(len(texts))
        ]
        # Align each item's last passage with the end of the item, so that it is as long as the others.
        last_start = queries.first_word + np.maximum(
            queries.n_words - _PASSAGE_WORDS, 0
        )
        starts = np.minimum(queries.starts * BLOCK_WORDS, last_start[queries.owners])
        terms = queries.terms[starts[:, None] + np.arange(_PASSAGE_WORDS)]
        self._vectors = normalize_rows(sum_rows(self._term_vectors, terms))
        self._terms = np.where(terms == queries.blank, -1, terms).astype(np.int32)
        self._lengths = (self._terms >= 0).sum(axis=1)
        # A short item covers only part of a document passage, which lowers the similarity of even an exact copy.
        self._min_cosines = (
            settings.min_cosine * (self._lengths / _PASSAGE_WORDS) ** 0.25
        ).astype(np.float32)
        self._is_short = queries.n_words[queries.owners] < settings.min_words
        self._min_cosines[self._is_short] = np.inf
        ngram_sizes = np.minimum(self._lengths, settings.quote_words)
        self._quotes = [
            _NgramIndex(self._terms, np.flatnonzero(ngram_sizes == n), n)
            for n in np.unique(ngram_sizes)
        ]

    def leaks(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Verify the candidate passages in a batch of texts and yield the confirmed leaks."""
        passages = Passages(batch["text"], self._vocabulary)
        settings = self._settings
        for passage_idx, query_idx, cosines, is_ngram_match in self._candidates(
            passages
        ):
            min_lcs = np.where(
                is_ngram_match,
                0,
                settings.paraphrase_overlap * self._lengths[query_idx],
            )
            lcs_lengths = self._words_in_common(
                passages, passage_idx, query_idx, min_lcs
            )
            mask = lcs_lengths >= min_lcs
            if not mask.any():
                continue
            passage_idx = passage_idx[mask]
            query_idx = query_idx[mask]
            cosines = cosines[mask]
            lcs_lengths = lcs_lengths[mask]
            doc_idx = passages.owners[passage_idx]
            item_idx = self._item_of[query_idx]
            overlaps = lcs_lengths / self._lengths[query_idx]
            pairs = list(zip(doc_idx.tolist(), item_idx.tolist()))
            answer_found_by_pair = {
                pair: _contains(passages.text(pair[0]), self._answers[pair[1]])
                for pair in set(pairs)
            }
            answer_found = np.array([answer_found_by_pair[pair] for pair in pairs])
            evidence = {
                "digest": batch["digest"].take(doc_idx),
                "item_id": self._item_ids.take(item_idx),
                "near_word": passages.starts[passage_idx] * BLOCK_WORDS
                - passages.first_word[doc_idx],
                "cosine": cosines.astype(float),
                "overlap": overlaps,
                "answer_found": answer_found,
            }
            is_copy = (
                is_ngram_match[mask]
                | (overlaps >= settings.copy_overlap)
                | (lcs_lengths >= settings.decisive_words)
            )
            yield pa.record_batch(evidence).filter(
                (is_copy & ~self._is_short[query_idx]) | answer_found
            )

    def _candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded-size batches of (document passage, query) pairs that are similar or share an n-gram.

        Each pair includes its cosine similarity and whether it has an exact n-gram match.
        """
        ngram_hits = [
            (ngram_index, *ngram_index.find(passages)) for ngram_index in self._quotes
        ]
        vectors, buffer = normalize_rows(passages.times(self._term_vectors)), []
        batch_size = max(_COSINES_PER_BATCH // len(self._vectors), 1)
        for offset in range(0, len(vectors), batch_size):
            cosines = vectors[offset : offset + batch_size] @ self._vectors.T
            is_ngram_match = np.zeros(cosines.shape, bool)
            for ngram_index, hit_passages, ngram_ids in ngram_hits:
                start, stop = hit_passages.searchsorted([offset, offset + batch_size])
                if start < stop:
                    is_ngram_match[
                        ngram_index.pairs(
                            hit_passages[start:stop] - offset, ngram_ids[start:stop]
                        )
                    ] = True
            passage_idx, query_idx = np.divmod(
                np.flatnonzero(is_ngram_match | (cosines >= self._min_cosines)),
                len(self._vectors),
            )
            buffer.append(
                (
                    offset + passage_idx,
                    query_idx,
                    cosines[passage_idx, query_idx],
                    is_ngram_match[passage_idx, query_idx],
                )
            )
            if (
                offset + batch_size >= len(vectors)
                or sum(len(batch[0]) for batch in buffer) >= 4096
            ):
                columns = [np.concatenate(column) for column in zip(*buffer)]
                yield from zip(
                    *(
                        np.array_split(column, len(column) // 8192 + 1)
                        for column in columns
                    )
                )
                buffer = []

    def _words_in_common(
        self,
        passages: Passages,
        passage_idx: np.ndarray,
        query_idx: np.ndarray,
        min_lcs: np.ndarray,
    ) -> np.ndarray:
        """Return the LCS length between each query and a short window around its paired document passage."""
        context_terms = passages.blocks[
            passages.starts[passage_idx, None] + np.arange(-1, 3)
        ].reshape(-1, 4 * BLOCK_WORDS, 1)
        is_equal = context_terms.astype(np.int32) == self._terms[query_idx, None, :]
        match_masks = (
            np.packbits(is_equal, bitorder="little")
            .view("<u4")
            .reshape(-1, 4 * BLOCK_WORDS)
        )
        lcs_lengths = common_subsequence_lengths(match_masks)
        # The full-context LCS is an upper bound, so only pairs that reach min_lcs need the sliding-window check.
        candidates = np.flatnonzero(lcs_lengths >= min_lcs)
        offsets = np.arange(4 * BLOCK_WORDS) - np.arange(4 * BLOCK_WORDS)[:, None]
        in_window = (offsets >= 0) & (
            2 * offsets < 3 * self._lengths[query_idx[candidates], None, None]
        )
        lcs_lengths[candidates] = common_subsequence_lengths(
            match_masks[candidates, None, :] * in_window
        ).max(axis=1)
        return lcs_lengths


def _contains(text: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.arange(len(text) - len(phrase) + 1)
    for offset, term in enumerate(phrase):
        starts = starts[text[starts + offset] == term]
    return len(starts) > 0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the passages that leak an item, with the text's ``digest``, ``item_id``, position and match evidence.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. Null texts on either side never match.
    """
    spark = docs.sparkSession
    answer_expr = "answer" if "answer" in benchmark.columns else "string(NULL)"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text", f"{answer_expr} AS answer"
    ).distinct()
    n_bytes = (
        items.selectExpr("sum(octet_length(concat_ws(' ', text, answer)))").first()[0]
        or 0
    )
    n_chunks = math.ceil(n_bytes / PORTION_BYTES)
    texts = repartition_single_file(docs.select("text"))

    leaks = [spark.createDataFrame([], _LEAK_COLUMNS)]
    for chunk_id in range(n_chunks):
        chunk = (
            items.where(f"pmod(xxhash64(item_id, text), {n_chunks}) = {chunk_id}")
            .toArrow()
            .sort_by("text")
        )
        n_words, n_answer_words = (
            Tokens(chunk[name].combine_chunks()).counts for name in ("text", "answer")
        )
        chunk = chunk.filter(
            (n_words > 0) & ((n_words >= settings.min_words) | (n_answer_words > 0))
        )
        if chunk.num_rows:
            leaks.append(_run_search(texts, _PassageSearcher(texts, chunk, settings)))
    return reduce(DataFrame.unionByName, leaks)


def _run_search(texts: DataFrame, searcher: _PassageSearcher) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield from searcher.leaks(batch)

    return store(
        texts.selectExpr("text", f"{TEXT_DIGEST} AS digest")
        .mapInArrow(search_partition, _LEAK_COLUMNS)
        .distinct()
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag, the ``leaked_items`` and their maximum ``overlap`` to each document.

    Clean documents, including null and empty texts, get an empty item list and an overlap of 0.
    """
    leaks = find_leaks(docs, benchmark, settings)
    leaks_by_digest = summarize(
        leaks,
        ["digest"],
        items="sort_array(collect_set(item_id))",
        overlap="max(overlap)",
    )
    return restore_original_columns(
        join_summary(
            nest_original_columns(docs, digest=TEXT_DIGEST),
            leaks_by_digest,
            ["digest"],
            "left",
        ),
        contaminated="overlap IS NOT NULL",
        leaked_items="coalesce(items, array())",
        overlap="coalesce(overlap, 0)",
    )
