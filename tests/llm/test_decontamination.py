import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rigsight.llm import decontamination
from rigsight.llm.decontamination import (
    LeakSettings,
    common_subsequence_lengths,
    flag_leaks,
)
from rigsight.llm.latent import Passages, LatentSpaceSettings, fit_latent_space
from rigsight.llm.words import Tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    replace_words,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


def make_contaminated_document(doc_id: int, passage: str, before: int = 0) -> tuple:
    return make_document(
        doc_id,
        f"{generate_text(doc_id, before + doc_id % 67)} {passage} {generate_text(-doc_id, doc_id % 5 * 9)}",
    )


def leaks(flagged_df) -> dict:
    return {
        row.doc_id: row.leaked_items
        for row in flagged_df.where("contaminated").collect()
    }


@given(
    st.lists(st.integers(0, 3), max_size=32),
    st.lists(st.integers(0, 3), min_size=1, max_size=64),
)
@settings(deadline=None)
def test_lcs_lengths_match_dynamic_programming(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
        )
    match_masks = [
        sum(1 << position for position, value in enumerate(left) if value == word)
        for word in right
    ]
    assert common_subsequence_lengths(np.array([match_masks], np.uint32)) == dp[-1, -1]


def test_latent_space_matches_exact_svd(spark):
    texts = [
        " ".join(f"topic{i % 4}{word}" for word in generate_text(i, 90).split())
        for i in range(120)
    ]
    benchmark_texts = pa.array(texts[:4])
    vocabulary = pd.Index(np.unique(Tokens(benchmark_texts).hashes()))

    def count_terms(passages):
        terms = np.hstack(
            [passages.blocks[passages.starts], passages.blocks[passages.starts + 1]]
        )
        return np.array(
            [np.bincount(row, minlength=len(vocabulary) + 1)[:-1] for row in terms]
        )

    tf_matrices = count_terms(Passages(pa.array(texts), vocabulary)), count_terms(
        Passages(benchmark_texts, vocabulary)
    )
    idf = np.log(
        (1 + len(np.vstack(tf_matrices))) / (np.vstack(tf_matrices) > 0).sum(axis=0)
    )
    exact_basis = np.linalg.svd(
        np.vstack([tf * idf / np.sqrt(len(tf)) for tf in tf_matrices])
    ).Vh[:4]
    docs_df = make_documents_df(
        spark, [make_document(*row) for row in enumerate(texts)]
    )
    projection = fit_latent_space(
        docs_df,
        benchmark_texts,
        vocabulary,
        LatentSpaceSettings(rank=4, oversampling=24, power_iterations=2),
    )
    assert np.linalg.svd(exact_basis @ (projection[:-1] / idf[:, None])).S.min() > 0.999


@pytest.mark.parametrize("portion_bytes", [256 << 10, 100_000])
def test_flags_all_injected_items_without_false_positives(
    spark, monkeypatch, portion_bytes
):
    monkeypatch.setattr(decontamination, "PORTION_BYTES", portion_bytes)
    items = [
        (item_id, generate_text(f"item{item_id}", 8 + item_id % 70), None)
        for item_id in range(600)
    ]
    rows = [
        make_contaminated_document(
            item_id, text.upper().replace(" ", ",\n") if item_id % 2 else text
        )
        for item_id, text, _ in items[:300]
    ]
    rows += [
        make_contaminated_document(300, items[300][1], before=70_000),
        *(make_document(n, generate_text(n, 300)) for n in range(1000, 1400)),
    ]
    flagged_df = flag_leaks(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA).drop("answer"),
    )
    assert leaks(flagged_df) == {item_id: [item_id] for item_id in range(301)}


def test_flags_paraphrase_only_when_answer_is_present(spark):
    question = generate_text("question", 24)
    other_question = generate_text("other", 24)
    benchmark_df = spark.createDataFrame(
        [(1, question, "Forty-two moons"), (2, other_question, None)], ITEMS_SCHEMA
    )
    rows = [
        make_contaminated_document(1, replace_words(question, 8)),
        make_contaminated_document(
            2, replace_words(question, 3) + f" {generate_text(0, 200)} forty two MOONS"
        ),
        make_contaminated_document(3, replace_words(question, 3)),
        make_contaminated_document(4, "forty two moons"),
        make_contaminated_document(
            5, " ".join(sorted(question.split())) + " forty two moons"
        ),
        make_contaminated_document(
            6,
            " ".join(
                replace_words(other_question, 2).split()[:-4]
                + other_question.split()[-4:]
            ),
        ),
    ]
    assert leaks(flag_leaks(make_documents_df(spark, rows), benchmark_df)) == {
        1: [1],
        2: [1],
        6: [2],
    }


def test_flags_partial_quote_at_every_offset(spark):
    # Synthetic items that share no words with the text surrounding the quotes.
    items = [
        [f"q{item_id}{word}" for word in generate_text(item_id, n_words).split()]
        for item_id, n_words in enumerate([20, 31, 59])
    ]
    rows, expected = [], {}
    for item_id, words in enumerate(items):
        for start, offset in np.ndindex(len(words) - 12, 32):
            for n_quoted in (12, 13):
                quote = " ".join(words[start : start + n_quoted])
                rows.append(
                    make_document(
                        len(rows),
                        f"{generate_text(start, offset)} {quote} {generate_text(offset, start % 3 * 20)}",
                    )
                )
            expected[len(rows) - 1] = [item_id]
    unrelated_items = [
        (item_id, generate_text(f"item{item_id}", 40), None)
        for item_id in range(3, 200)
    ]
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(words), None) for n, words in enumerate(items)] + unrelated_items,
        ITEMS_SCHEMA,
    )
    for min_cosine in (LeakSettings.min_cosine, 2.0):
        assert (
            leaks(
                flag_leaks(
                    make_documents_df(spark, rows),
                    benchmark_df,
                    LeakSettings(min_cosine=min_cosine),
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    "long_items",
    [[], [(9, generate_text("long item", 40), None)]],
    ids=["alone", "beside a long one"],
)
def test_short_item_requires_exact_match_and_answer(spark, long_items):
    # The questions and answers are synthetic.
    items = [
        (1, "Who founded the city of Zorp?", "Queen Blix"),
        (2, "Glorb?", "seven"),
        (3, "Where is Zorp?", None),
    ]
    rows = [
        make_contaminated_document(
            doc_id, "WHO founded the city of Zorp? It was queen Blix."
        )
        for doc_id in range(32)
    ]
    rows += [
        make_document(40, "Glorb: seven"),
        make_contaminated_document(41, "Who founded the city of Zorp?"),
        make_contaminated_document(42, "Queen Blix"),
        make_contaminated_document(43, "Who founded the old city of Zorp? Queen Blix"),
        make_contaminated_document(44, "Where is Zorp? Glorb."),
    ]
    flagged_df = flag_leaks(
        make_documents_df(spark, rows),
        spark.createDataFrame(items + long_items, ITEMS_SCHEMA),
    )
    assert leaks(flagged_df) == {doc_id: [1] for doc_id in range(32)} | {40: [2]}


def test_handles_edge_case_rows_and_empty_inputs(spark):
    duplicate_text = generate_text("twice", 40)
    null_id_text = generate_text("nameless", 40)
    items = [
        (1, duplicate_text, ""),
        (1, duplicate_text, ""),
        (None, null_id_text, None),
        (3, None, "x"),
        (4, "", None),
        (5, "lonely", None),
    ]
    docs_df = with_extra_columns(make_documents_df(spark, EDGE_CASE_ROWS), "overlap")
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    flagged_df = flag_leaks(docs_df, benchmark_df)
    assert (
        leaks(flagged_df) == {9010: [1], None: []}
        and flagged_df.count() == len(EDGE_CASE_ROWS)
        and preserves_extra_columns(flagged_df)
    )
    assert leaks(flag_leaks(docs_df, benchmark_df.limit(0))) == {}
    assert flag_leaks(docs_df.limit(0), benchmark_df).isEmpty()
