from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from rigsight.llm.corpus import SCHEMAS
from rigsight.workspace import store
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    replace_words,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
)

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = [
    make_document(
        n, generate_text(n, 150), "en" if n % 5 else "fr", "big" if n % 4 else "small"
    )
    for n in range(600)
]
# The toxic term is synthetic.
TOXIC_DOCS = [
    make_document(n, generate_text(n, 80) + " you grobnik") for n in range(1000, 1040)
]
DUPLICATE_DOCS = [
    make_document(2000, CLEAN_DOCS[0][1]),
    make_document(2001, replace_words(CLEAN_DOCS[1][1], 100)),
]
# The toxicity filter drops the first copy of this text, so this one survives deduplication.
NON_TOXIC_DUPLICATE_DOC = make_document(2002, generate_text(1000, 80))
CONTAMINATED_DOC = make_document(
    3000, f"{generate_text('before', 50)} {BENCHMARK_TEXT} {generate_text('after', 50)}"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            NON_TOXIC_DUPLICATE_DOC,
            CONTAMINATED_DOC,
        ],
        "labels": [
            (row[0], 1, int(row in TOXIC_DOCS))
            for row in CLEAN_DOCS[:200] + TOXIC_DOCS[20:]
        ],
        "benchmark": [(1, BENCHMARK_TEXT, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus, tmp_path).toPandas()
    stage_outputs = {
        name: pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    }
    expected = {
        "toxicity": [
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            NON_TOXIC_DUPLICATE_DOC,
            CONTAMINATED_DOC,
        ],
        "near_duplicates": [*CLEAN_DOCS, NON_TOXIC_DUPLICATE_DOC, CONTAMINATED_DOC],
        "decontamination": [*CLEAN_DOCS, NON_TOXIC_DUPLICATE_DOC],
    }
    for name, rows in expected.items():
        assert sorted(stage_outputs[name].itertuples(index=False, name=None)) == rows
    assert len(stage_outputs["mixing"]) == pytest.approx(0.6 * 601, rel=0.1)
    assert (stage_outputs["mixing"].source == "small").mean() == pytest.approx(
        1 / (1 + 3**0.5), abs=0.04
    )
    assert sorted(result_df.doc_id) == sorted(stage_outputs["mixing"].doc_id) and set(
        result_df.shard
    ) == set(range(8))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, corpus, name, stage
):
    colliding_cols = ["rejected", "class_id", "contaminated", "topic", "sampled"]
    docs_df = store(
        with_extra_columns(make_documents_df(spark, EDGE_CASE_ROWS), *colliding_cols)
    )
    result_df = store(stage(spark, docs_df, corpus))
    assert result_df.columns[
        : len(docs_df.columns)
    ] == docs_df.columns and preserves_extra_columns(result_df)
    assert result_df.select(colliding_cols).distinct().collect() == [
        ("mine",) * len(colliding_cols)
    ]
    dropped_rows = Counter(EDGE_CASE_ROWS) - Counter(
        row[:5] for row in result_df.collect()
    )
    if name != "mixing":
        assert [row[0] for row in dropped_rows] == (
            [9004, 9010] if name == "near_duplicates" else []
        )
    assert stage(spark, docs_df.limit(0), corpus).isEmpty()
