import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rigsight.llm import kneser_ney, quality, trigrams
from rigsight.llm.kneser_ney import ModelSettings, estimate_discounts, fit_trigram_model
from rigsight.llm.quality import flag_quality, score_perplexity
from rigsight.sources import filesystem
from rigsight.workspace import Output
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)


class ReferenceLanguageModel:
    """Dictionary-based Kneser-Ney trigram model that follows the recursive definition."""

    def __init__(self, texts: list[str], settings: ModelSettings):
        self.words = {word for text in texts for word in text.split()}
        raw_counts = Counter(
            ngram[offset:]
            for text in texts
            for ngram in self.trigrams(text)
            for offset in (0, 1)
        )
        counts = {
            3: {ngram: count for ngram, count in raw_counts.items() if len(ngram) == 3}
        }
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.totals = Counter()
        self.kept = defaultdict(Counter)
        for order, ngrams in counts.items():
            discounts = estimate_discounts(Counter(ngrams.values()))
            for ngram, count in ngrams.items():
                self.totals[ngram[:-1]] += count
                if order == 1 or raw_counts[ngram] >= settings.min_count:
                    self.kept[ngram[:-1]][ngram[-1]] = (
                        count - discounts[min(count, 3) - 1]
                    )
        self.freed = {
            context: total - self.kept[context].total()
            for context, total in self.totals.items()
        }

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            "<s>",
            "<s>",
            *(word if word in self.words else "<unk>" for word in text.split()),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 2)
        context = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[context]
        return (
            (self.kept[context][ngram[-1]] + self.freed[context] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def perplexity(self, text: str) -> float:
        ngrams = self.trigrams(text)
        return math.exp(
            -math.fsum(math.log(self.probability(ngram)) for ngram in ngrams)
            / len(ngrams)
        )


def generate_phrases(seed: object, count: int) -> str:
    """Generate text with recurring word sequences to mimic natural language."""
    return " ".join(
        generate_text(word, 1 + len(word) % 3)
        for word in generate_text(seed, count).split()
    )


TRUSTED_TEXTS = [generate_phrases(seed, 60) for seed in range(150)] + [
    "",
    "again and again and again",
] * 120


def test_discounts_match_hand_computed_values():
    assert estimate_discounts({1: 100, 2: 25, 3: 10, 4: 5}) == pytest.approx(
        (2 / 3, 1.2, 5 / 3)
    )
    assert (
        estimate_discounts({1: 3})
        == estimate_discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(
    ("settings", "hot_words"),
    [(ModelSettings(1), 1 << 20), (ModelSettings(1), 500), (ModelSettings(2), 500)],
    ids=["whole", "whole with few hot words", "pruned"],
)
def test_perplexity_matches_reference_model(spark, monkeypatch, settings, hot_words):
    monkeypatch.setattr(kneser_ney, "HOT_WORDS", hot_words)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 5000)
    monkeypatch.setattr(quality, "GRAMS_PER_SHARD", 2000)
    monkeypatch.setattr(quality, "TEXT_BYTES_PER_TASK", 20_000)
    reference = ReferenceLanguageModel(TRUSTED_TEXTS, settings)
    for context in [
        ("<s>", "<s>"),
        tuple(TRUSTED_TEXTS[0].split()[:2]),
        ("<unk>", "again"),
    ]:
        vocabulary = [*reference.words, "<unk>", "</s>"]
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)

    model = fit_trigram_model(
        make_documents_df(
            spark, [make_document(0, text) for text in [*TRUSTED_TEXTS, None]]
        ),
        settings,
    )
    rows = [
        make_document(seed, generate_phrases(seed, seed)) for seed in range(140, 170)
    ] + [make_document(1, TRUSTED_TEXTS[-1]), *EDGE_CASE_ROWS]
    scored_df = score_perplexity(
        with_extra_columns(make_documents_df(spark, rows), "perplexity"), model
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and preserves_extra_columns(scored_df)
    for row in scored_rows:
        assert row.n_tokens == len((row.text or "").split())
        assert row.perplexity == (
            None
            if row.text is None
            else pytest.approx(reference.perplexity(row.text), rel=1e-5)
        )


def test_vocabulary_supports_over_a_million_words(spark):
    # Synthetic words, each occurring twice.
    text_expr = "array_join(transform(sequence(0, 999), at -> concat('w', id % 1100 * 1000 + at)), ' ') AS text"
    model = fit_trigram_model(spark.range(2200).selectExpr(text_expr))
    rows = [
        make_document(1, "w5 w6 w7 w8 w9"),
        make_document(2, "w9 w8 w7 w6 w5"),
        make_document(3, "x5 x6 x7 x8 x9"),
    ]
    scored_rows = (
        score_perplexity(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    in_order_ppl, reversed_ppl, unseen_ppl = (row.perplexity for row in scored_rows)
    assert 1000 * in_order_ppl < min(reversed_ppl, unseen_ppl)


def test_singleton_ngrams_are_not_pruned_by_default(spark):
    texts = TRUSTED_TEXTS[:5]
    docs_df = make_documents_df(
        spark, [make_document(*row) for row in enumerate(texts)]
    )
    reference = ReferenceLanguageModel(texts, ModelSettings(1))
    scored_rows = (
        score_perplexity(docs_df, fit_trigram_model(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in scored_rows] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-5
    )


def test_fit_writes_under_20_bytes_per_token(spark, monkeypatch):
    sizes, original_save = [], Output.save

    def save_and_record_size(output, name, *args, **kwargs):
        saved_df = original_save(output, name, *args, **kwargs)
        sizes.append(filesystem.size_in_bytes(spark, output.path(name)))
        return saved_df

    monkeypatch.setattr(Output, "save", save_and_record_size)
    # Synthetic words in random order. A few are frequent, but most trigrams occur only once.
    word_expr = "concat('w', int(pow(20000, pmod(xxhash64(id, at), 1000000) / 1e6)))"
    texts_df = spark.range(1000).selectExpr(
        f"array_join(transform(sequence(0, 499), at -> {word_expr}), ' ') AS text"
    )
    model = fit_trigram_model(texts_df)
    assert sum(sizes) < 20 * model.n_tokens


def test_perplexity_matches_reference_with_merged_shards_and_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "HOT_WORDS", 20)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 700)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    model = fit_trigram_model(
        make_documents_df(spark, [make_document(0, text) for text in TRUSTED_TEXTS])
    )
    assert model.n_shards > 2 * kneser_ney.MIN_SHARDS
    rows = [
        make_document(seed, generate_phrases(seed, 60))
        for seed in [*range(140, 160), 140, 159]
    ] + [make_document(1, "")]
    reference = ReferenceLanguageModel(TRUSTED_TEXTS, ModelSettings())
    scored_rows = score_perplexity(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.n_tokens == len(row.text.split())
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)


def test_ngram_router_peak_memory_is_under_twice_the_batch_size():
    texts = TRUSTED_TEXTS[:150] * 40
    batch = pa.record_batch({"key": np.arange(len(texts)), "text": texts})
    hot_words = np.unique(trigrams.tokenize(batch["text"]).hashes().view(np.int64))
    router = quality._NgramRouter(
        hot_words, [], np.zeros((2, 8), np.uint8), 8, range(2), 1
    )
    tracemalloc.start()
    try:
        ((_, doc_metadata, _),) = router.packets(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert trigrams.unpack(doc_metadata)[2].tolist() == [
        len(text.split()) + 1 for text in texts
    ]
    assert peak_bytes < 2 * batch.nbytes


def test_vocabulary_keys_stay_distinct_on_slot_collision():
    vocabulary = trigrams.Vocabulary(np.array([5, 5 + (1 << 40), -7]))
    keys = vocabulary.keys(np.array([-7, 5 + (1 << 40), 5, 5 + (1 << 41), 0, -1]))
    assert (keys[:3] - trigrams.FIRST_WORD).tolist() == [2, 1, 0]
    assert (keys[3:] < 0).all() and len(set(keys)) == 6


def test_flags_low_quality_documents_using_per_language_thresholds(spark):
    model = fit_trigram_model(
        make_documents_df(spark, [make_document(0, text) for text in TRUSTED_TEXTS])
    )
    rows = [make_document(None, None)]
    for doc_id in range(1000, 1100):
        # Synthetic low-quality text has symbols appended to its words. Null-language text uses known words in random order.
        text, lang = (
            (generate_phrases(doc_id, 80), "en")
            if doc_id < 1050
            else (generate_text(doc_id, 160), None)
        )
        rows.append(
            make_document(
                doc_id, text.replace(" ", "$$ ") if doc_id % 10 == 0 else text, lang
            )
        )
    flagged_rows = flag_quality(
        make_documents_df(spark, rows), model, quantile=0.9
    ).collect()
    assert {row.doc_id for row in flagged_rows if not row.keep} == {
        None,
        *range(1000, 1100, 10),
    }
    thresholds = {row.lang: row.threshold for row in flagged_rows}
    assert (
        thresholds["en"]
        < min(row.perplexity for row in flagged_rows if row.lang is None)
        <= thresholds[None]
    )


def test_empty_training_corpus_keeps_all_non_null_texts(spark):
    model = fit_trigram_model(make_documents_df(spark, []))
    assert all(
        row.keep == (row.text is not None)
        for row in flag_quality(
            make_documents_df(spark, EDGE_CASE_ROWS), model
        ).collect()
    )
    assert flag_quality(make_documents_df(spark, []), model).isEmpty()
