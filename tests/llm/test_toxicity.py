import random
import tracemalloc

import numpy as np
import pytest

from rigsight.llm.lasso import IncidenceMatrix, fit_lasso
from rigsight.llm.toxicity import ChainSettings, fit_chain, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)

# Synthetic words representing two toxicity categories.
INSULTS = ["grobnik", "snarf", "blätherskite"]
THREATS = ["kwashem", "vorpalize"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_labelled_corpus(doc_ids: range) -> tuple[list, list]:
    rows, labels = [], []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        toxic_words = [rng.choice(INSULTS)] * has_insult + [
            rng.choice(THREATS).upper() + "!"
        ] * has_threat
        rows.append(
            make_document(
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, rng.randrange(5, 200)),
                        *toxic_words,
                        generate_text(-doc_id, 9),
                    ]
                ),
            )
        )
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return rows, labels


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = make_labelled_corpus(range(900))
    edge_case_labels = [
        (None, 1, 1, 1),
        (9001, 1, 1, 1),
        (9003, 0, None, 0),
        (9010, None, None, None),
        (77_777, 1, 1, 1),
    ]
    labels = spark.createDataFrame(
        labels + labels[:1] + edge_case_labels, LABELS_SCHEMA
    )
    return fit_chain(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        labels,
        ["insult", "threat", "toxic"],
        ChainSettings(800),
    )


def test_held_out_accuracy_is_high_for_every_category(spark, chain):
    rows, labels = make_labelled_corpus(range(2000, 2500))
    scored_df = score_toxicity(make_documents_df(spark, rows), chain).join(
        spark.createDataFrame(labels, LABELS_SCHEMA), "doc_id"
    )
    accuracy_exprs = [
        f"avg(int(({category}_probability > 0.5) = ({category} = 1)))"
        for category in chain.links
    ]
    assert (
        min(
            scored_df.selectExpr(
                *accuracy_exprs, "avg(int(rejected = (toxic = 1)))"
            ).first()
        )
        >= 0.99
    )


def test_lasso_selects_all_predictive_terms():
    # Each of the 1,000 terms occurs in four positive examples, which contain no other term.
    labels = np.repeat([1.0, 0.0], [4000, 8000])
    positives = np.arange(4000)
    dense_features = np.ones((len(labels), 1))
    incidence = IncidenceMatrix(positives, positives // 4, len(labels))
    model = fit_lasso(
        dense_features,
        incidence,
        labels,
        np.ones(len(labels), bool),
        ChainSettings.penalty,
    )
    probabilities = model.predict(dense_features, incidence)
    assert (
        np.count_nonzero(model.sparse) == 1000
        and ((probabilities > 0.5) == labels).all()
    )
    assert incidence.per_feature(labels - probabilities) == pytest.approx(
        ChainSettings.penalty, abs=0.011
    )


def test_inverted_index_peak_memory_is_under_twice_the_feature_array_size():
    examples = np.arange(10_000, dtype=np.uint16).repeat(300)
    features = np.random.default_rng(0).integers(5000, size=len(examples))
    tracemalloc.start()
    sums = IncidenceMatrix(examples, features, 10_000).per_feature(
        np.arange(10_000.0), np.arange(5000)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * features.nbytes
    assert (sums == np.bincount(features, examples)).all()


def test_last_classifier_uses_upstream_predictions(chain):
    assert (chain.links["toxic"].dense[1:] > 1).all()


def test_overfit_upstream_classifier_gets_low_weight(spark):
    # The labels are random, so the first classifier can overfit them but cannot generalise.
    rows = [make_document(doc_id, generate_text(doc_id, 300)) for doc_id in range(300)]
    random_labels = [
        (doc_id, label := random.Random(doc_id).randrange(2), label)
        for doc_id in range(300)
    ]
    labels_df = spark.createDataFrame(
        random_labels, "doc_id bigint, first int, second int"
    )
    assert (
        fit_chain(make_documents_df(spark, rows), labels_df, ["first", "second"])
        .links["second"]
        .dense[1]
        < 1
    )


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, chain):
    rows = [
        *EDGE_CASE_ROWS,
        make_document(1, generate_text("filler", 50_000) + " Snarf."),
    ]
    scored_df = score_toxicity(
        with_extra_columns(make_documents_df(spark, rows), "rejected", "chances"),
        chain,
        ["toxic"],
    )
    assert scored_df.count() == len(rows) and preserves_extra_columns(scored_df)
    assert [row.doc_id for row in scored_df.filter("rejected").collect()] == [1]
    assert score_toxicity(make_documents_df(spark, []), chain).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(9003, 0, 0, 0)], [(9010, 0, 0, 0)]],
    ids=["none", "no words", "no abuse"],
)
def test_rejects_nothing_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    chain = fit_chain(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), ["insult", "toxic"]
    )
    assert score_toxicity(docs_df, chain).select(
        "rejected", "toxic_probability"
    ).distinct().collect() == [(False, 0.0)]
