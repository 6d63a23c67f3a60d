import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rigsight.llm import minhash, near_duplicates
from rigsight.llm.components import connected_components
from rigsight.llm.minhash import JoinSettings
from rigsight.llm.near_duplicates import jaccard_join
from rigsight.workspace import Scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    replace_words,
    preserves_extra_columns,
    generate_text,
    with_extra_columns,
    tokenize_words,
)


def make_near_duplicate_corpus() -> list[tuple]:
    texts = [generate_text(seed, 80) for seed in range(40)]
    # Pairs above and below the Jaccard threshold, and one exactly at it: 16 of 20 shingles.
    for interval in range(20, 90, 3):
        texts += [
            generate_text(-interval, 300),
            replace_words(generate_text(-interval, 300), interval),
        ]
    texts += [
        generate_text("edge", 24),
        generate_text("edge", 20),
        generate_text("edge", 16),
    ]
    # A transitive chain whose endpoints don't overlap, plus dense clusters of near and exact duplicates.
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [generate_text("crowd", 120) + f" own{i}" for i in range(60)] + [
        generate_text("crowd", 120)
    ] * 150
    # Peripheral documents that match only part of the dense cluster, or only each other.
    texts += [
        generate_text("crowd", 120) + " " + generate_text("fringe", length)
        for length in range(2, 60, 2)
    ]
    # A shared passage alone is not a match. Short texts are compared as a whole.
    texts += [
        generate_text("passage", 60) + " " + generate_text(f"rest{i}", 30)
        for i in range(40)
    ]
    texts += ["Two words", "two, WORDS!", "two other words"]
    doc_ids = random.Random(0).sample(range(5000), len(texts))
    return (
        [make_document(*row) for row in zip(doc_ids, texts)]
        + EDGE_CASE_ROWS
        + [make_document(None, texts[0])]
    )


def cluster_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    """Return the cluster ID, match count, cluster size and canonical row index for each row."""
    tokenized_docs = [tokenize_words(row[1] or "") for row in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized_docs
    ]

    def is_match(i: int, j: int) -> bool:
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        is_exact_duplicate = rows[i][1] is not None and rows[i][1] == rows[j][1]
        return (
            i == j
            or is_exact_duplicate
            or n_shared > 0
            and 5 * n_shared >= 4 * len(shingle_sets[i] | shingle_sets[j])
        )

    adjacency = reachability = np.array(
        [[is_match(i, j) for j in range(len(rows))] for i in range(len(rows))]
    )
    for _ in range(6):
        reachability = reachability.astype(float) @ reachability > 0
    canonical_indices = [
        min(np.flatnonzero(members), key=lambda i: (rows[i][0] is None, rows[i][0]))
        for members in reachability
    ]
    return [
        (rows[i][0], matches.sum() - 1, members.sum(), i)
        for i, matches, members in zip(canonical_indices, adjacency, reachability)
    ]


@pytest.mark.parametrize("block_texts", [1024, 16])
def test_jaccard_join_matches_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rows = make_near_duplicate_corpus()
    joined_df = jaccard_join(
        with_extra_columns(make_documents_df(spark, rows), "class_id", "node")
    )
    expected = Counter(
        (*row[:2], *cluster_info[:3])
        for row, cluster_info in zip(rows, cluster_duplicates_brute_force(rows))
    )
    assert (
        Counter(
            joined_df.select(
                "doc_id", "text", "class_id", "n_links", "class_size"
            ).collect()
        )
        == expected
    )
    assert preserves_extra_columns(joined_df)


def test_dense_cluster_is_matched_without_pairwise_block_comparisons(
    spark, monkeypatch
):
    original_verify = near_duplicates._verify
    neighbour_counts = []

    def verify_spy(routed_df, settings):
        neighbour_counts.append(
            routed_df.selectExpr("sum(size(neighbours))").first()[0]
        )
        return original_verify(routed_df, settings)

    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    joined_df = jaccard_join(
        make_documents_df(
            spark,
            [
                make_document(n, f"{generate_text('crowd', 200)} own{n}")
                for n in range(500)
            ],
        )
    )
    assert joined_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 499, 500)
    ] and neighbour_counts == [0]


def test_prefix_collision_rate_matches_recall_formula():
    texts = [
        " ".join(f"p{pair}w{i}" for i in range(length))
        for pair in range(2000)
        for length in (54, 44)
    ]
    paths = minhash.compute_trie_paths(
        *minhash.hash_shingles(pa.array(texts), 5), JoinSettings(trees=4)
    ).view(np.uint64)
    for prefix_length in (3, 6, 8):
        has_collision = (
            (paths[::2] ^ paths[1::2]) >> 8 * (minhash.TRIE_DEPTH - prefix_length) == 0
        ).any(axis=1)
        assert has_collision.mean() == pytest.approx(
            JoinSettings(trees=4).recall(prefix_length), abs=0.03
        )
    assert [
        JoinSettings(target_recall=recall).shortest_prefix
        for recall in (0.99, 0.999, 0.9999)
    ] == [8, 7, 6]


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7000, 7000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint"), Scratch(spark)
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in [*range(501, 900), 999]
    ]


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
