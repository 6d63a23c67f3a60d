from collections import Counter, defaultdict

import pytest

from rigsight.llm.boilerplate import (
    find_boilerplate,
    merge_sketches,
    remove_boilerplate,
    sketch_sites,
)
from tests.llm.corpora import make_documents_df


def remove_boilerplate_brute_force(rows: list[tuple], min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    cleaned_rows = Counter()
    for _, text, _, source, _ in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(source)
    sites_by_line[""].clear()
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        cleaned_rows[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return cleaned_rows


def test_high_threshold_is_exact_despite_approximate_merged_sketches(spark):
    site_counts = [*range(1990, 2011), 500, 5000]
    docs_df = spark.createDataFrame([(count,) for count in site_counts], "count int")
    docs_df = docs_df.selectExpr(
        "concat('line ', count) AS text", "explode(sequence(1, count)) AS source"
    )
    partial_sketches = [
        sketch_sites(docs_df.filter(f"source % 3 != {remainder}"))
        for remainder in (0, 1)
    ]
    boilerplate_rows = find_boilerplate(
        docs_df, min_sites=2000, sketches=merge_sketches(*partial_sketches)
    ).collect()
    assert sorted(row.n_sites for row in boilerplate_rows if row.is_exact) == list(
        range(2000, 2011)
    )
    assert [row.n_sites for row in boilerplate_rows if not row.is_exact] == [
        pytest.approx(5000, rel=0.05)
    ]


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).isEmpty()
