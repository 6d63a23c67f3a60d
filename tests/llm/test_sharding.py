import itertools
from collections import Counter

import numpy as np
import pytest

from rigsight.llm.sharding import (
    assign_shards,
    list_file_ranges,
    hilbert_index,
    write_shards,
)
from rigsight.workspace import Output
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    make_documents_df,
    has_no_python_udfs,
    preserves_extra_columns,
    with_extra_columns,
)


def assert_valid_sharding(rows, n_shards: int) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    cells = [
        (list(cell),) for cell in itertools.product(range(1 << bits), repeat=n_axes)
    ]
    indexed_df = spark.createDataFrame(cells, "cell array<int>").selectExpr(
        hilbert_index("cell", n_axes, bits), "cell"
    )
    indexes, path = zip(*sorted(indexed_df.collect()))
    assert indexes == tuple(range(len(cells)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'' AS text", "pow(id % 64, 3) AS x", "id div 64 AS y"
    )
    files = list_file_ranges(
        write_shards(grid_df, Output(spark, tmp_path), 16, ["x", "y"]), ["x", "y"]
    ).collect()
    assert sum(file.n_rows for file in files) == 4096
    assert (
        sum(file.n_rows for file in files if file.min_x <= 20**3 <= file.max_x) == 1024
    )
    assert sum(file.n_rows for file in files if file.min_y <= 40 <= file.max_y) == 1024


def test_sharding_is_balanced_and_deterministic_with_many_duplicates(spark):
    rows = [
        make_document(
            doc_id, "same" if doc_id % 2 else "x" * doc_id, source=f"s{doc_id % 4}"
        )
        for doc_id in range(803)
    ]
    sharded_df = assign_shards(make_documents_df(spark, rows), 8)
    sharded_rows = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_valid_sharding(sharded_rows, 8)
    partition_sizes = Counter()
    for row in sharded_rows:
        partition_sizes[row.task] += len(row.text) + 1
    assert (
        max(partition_sizes.values())
        < 1.1 * partition_sizes.total() / len(partition_sizes)
        and len(partition_sizes) >= 8
        and has_no_python_udfs(sharded_df)
    )
    assert set(assign_shards(make_documents_df(spark, rows[::-1]), 8).collect()) == set(
        sharded_df.collect()
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []],
    ids=["odd", "fewer rows than shards", "empty"],
)
def test_sharding_handles_edge_cases(spark, rows):
    sharded_df = assign_shards(
        with_extra_columns(make_documents_df(spark, rows), "shard", "position"), 8
    )
    sharded_rows = sharded_df.collect()
    assert_valid_sharding(sharded_rows, 8)
    assert Counter(row[:5] for row in sharded_rows) == Counter(rows) and (
        not rows or preserves_extra_columns(sharded_df)
    )
