"""Approximate nearest neighbour search by cosine similarity, using an LSH forest (Bawa et al. 2005).

Each tree hashes a vector to a 64-bit signature using random hyperplanes, and is stored as a sorted
array of signatures. A query finds its longest matching prefix in every tree, then shortens the prefix
in all trees together until it has enough candidates. Candidates are ranked by exact cosine similarity.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, so clusters of
similar vectors cause no skew. The number of candidates is calibrated per shard against brute force.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rigsight.kernels.arrays import lists_to_matrix, to_lists
from rigsight.llm.words import concat_ranges
from rigsight.operators.ordering import over
from rigsight.workspace import store, task_count

# One task searches one shard for one block of queries.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096

# Masks of the bits outside a prefix, from the full signature down to the empty prefix.
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """LSH forest settings. Each shard is tuned to reach ``target_recall`` at ``k`` on a sample of ``probes`` rows."""

    k: int = 5
    target_recall: float = 0.97
    trees: int = 48
    probes: int = 128
    seed: int = 42

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 64-bit signature for each tree."""
        hyperplanes = np.random.default_rng(self.seed).standard_normal(
            (self.trees, vectors.shape[1], 64)
        )
        return np.hstack(
            [
                np.packbits(vectors @ tree_planes > 0, axis=1).view("<u8")
                for tree_planes in hyperplanes
            ]
        )


class _Shard:
    """One shard's vectors, sorted by id, and their LSH forest."""

    def __init__(self, rows: pa.Table, signatures: np.ndarray):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _rescale_vectors(rows)
        self._norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        self._members = signatures.T.argsort(axis=1)
        self._trees = np.take_along_axis(signatures.T, self._members, axis=1)

    def candidates(self, signatures: np.ndarray, n_candidates: int) -> np.ndarray:
        """Return the row indices matching the longest prefix that yields at least ``n_candidates`` across all trees."""
        trees = list(zip(self._trees, signatures))
        starts = np.array(
            [
                tree.searchsorted(signature & ~_LOW_BIT_MASKS, "left")
                for tree, signature in trees
            ]
        )
        stops = np.array(
            [
                tree.searchsorted(signature | _LOW_BIT_MASKS, "right")
                for tree, signature in trees
            ]
        )
        is_candidate = np.zeros(len(self.ids), bool)
        tree_offsets = np.arange(len(signatures)) * len(self.ids)
        # Skip levels that have too few matches even before deduplication.
        for level in np.flatnonzero(
            (stops - starts).sum(axis=0) >= min(n_candidates, len(is_candidate))
        ):
            is_candidate[
                self._members.take(
                    concat_ranges(
                        tree_offsets + starts[:, level],
                        stops[:, level] - starts[:, level],
                    )
                )
            ] = True
            if np.count_nonzero(is_candidate) >= min(n_candidates, len(is_candidate)):
                break
        return np.flatnonzero(is_candidate)

    def best(
        self, rows: np.ndarray, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact cosine similarities of the ``k`` nearest ``rows``, excluding the query itself."""
        rows = rows[self.ids[rows] != query_id]
        # Row-wise sums give identical vectors identical scores, which a matrix product doesn't guarantee.
        scores = (self.vectors[rows] * query).sum(axis=1) / (
            self._norms[rows] * np.sqrt(np.square(query).sum())
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_k]], scores[top_k]


@dataclass(frozen=True)
class ForestIndex:
    """A materialised table of valid vectors, each with its ``shard``, signatures (``strings``) and per-shard ``n_candidates``."""

    table: DataFrame
    n_shards: int
    settings: IndexSettings

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score`` of the nearest neighbours found.

        A query never matches itself and is only compared with vectors of the same dimension. Ties go to the smaller id.
        Queries are filtered in the same way as the indexed rows; see :func:`filter_valid_vectors`.
        """
        return self._nearest(queries, _Shard.candidates)

    def recall(self, queries: DataFrame) -> float:
        """Return the recall of :meth:`search`, measured against a blockwise brute-force search."""
        exact = self._nearest(
            queries, lambda shard, signatures, n_candidates: np.arange(len(shard.ids))
        )
        approximate = self.search(queries).selectExpr(
            "query_id", "vec_id", "true AS found"
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.selectExpr("coalesce(avg(double(found IS NOT NULL)), 1)").first()[
            0
        ]

    def _nearest(
        self,
        queries: DataFrame,
        select_candidates: Callable[[_Shard, np.ndarray, int], np.ndarray],
    ) -> DataFrame:
        settings = self.settings
        queries = store(filter_valid_vectors(queries))
        n_blocks = queries.count() // BLOCK_QUERIES + 1

        def search_shard(query_block: pa.Table, rows: pa.Table) -> pa.Table:
            if not query_block.num_rows or not rows.num_rows:
                return _NEIGHBOUR_SCHEMA.empty_table()
            rows = rows.sort_by("vec_id")
            vectors = _rescale_vectors(query_block)
            results = []
            shard = _Shard(rows, lists_to_matrix(rows["strings"]).view(np.uint64))
            n_candidates = rows["n_candidates"][0]
            for query_id, query, signatures in zip(
                query_block["vec_id"].to_numpy(),
                vectors,
                settings.hash_strings(vectors),
            ):
                ids, scores = shard.best(
                    select_candidates(shard, signatures, n_candidates.as_py()),
                    query,
                    query_id,
                    settings.k,
                )
                results.append((np.full(len(ids), query_id), ids, scores))
            return pa.table(
                list(map(np.concatenate, zip(*results))), schema=_NEIGHBOUR_SCHEMA
            )

        task_keys = ["dimension", "shard", "block"]
        explode_shards = f"explode(sequence(0L, {self.n_shards - 1}))"
        explode_blocks = f"explode(sequence(0L, {n_blocks - 1}))"
        query_side = queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
            f"{explode_shards} AS shard",
        )
        sides = query_side, self.table.selectExpr("*", f"{explode_blocks} AS block")
        query_side, index_side = (
            side.repartition(task_count(side.sparkSession), *task_keys).groupBy(
                *task_keys
            )
            for side in sides
        )
        neighbours = query_side.cogroup(index_side).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank_expr = f"row_number() {over(['query_id'], 'score DESC, vec_id')} AS rank"
        return neighbours.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            f"rank <= {settings.k}"
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the ``vec_id``, ``embedding`` and ``dimension`` of each valid row.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    is_finite = "forall(embedding, component -> coalesce(abs(component) < double('inf'), false))"
    valid = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, component -> component != 0)"
    )
    deduplicated = (
        valid.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .groupBy("vec_id")
        .agg({"embedding": "min"})
    )
    return deduplicated.toDF("vec_id", "embedding").selectExpr(
        "*", "array_size(embedding) AS dimension"
    )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> ForestIndex:
    """Build an index over the valid rows of a table with ``vec_id`` and ``embedding`` columns."""
    vectors = filter_valid_vectors(embeddings)
    n_shards = embeddings.count() // SHARD_ROWS + 1

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        signatures = settings.hash_strings(_rescale_vectors(rows))
        n_candidates = np.full(
            len(signatures),
            _calibrate_candidate_count(_Shard(rows, signatures), signatures, settings),
        )
        return rows.append_column(
            "strings", to_lists(signatures.view(np.int64))
        ).append_column("n_candidates", [n_candidates])

    sharded = vectors.selectExpr(
        "*", f"pmod(xxhash64(vec_id, {settings.seed}), {n_shards}) AS shard"
    )
    schema = ", ".join(
        [*map(" ".join, sharded.dtypes), "strings array<bigint>", "n_candidates bigint"]
    )
    shard_groups = sharded.repartition(
        task_count(sharded.sparkSession), "dimension", "shard"
    ).groupBy("dimension", "shard")
    return ForestIndex(
        store(shard_groups.applyInArrow(index_shard, schema)), n_shards, settings
    )


def _rescale_vectors(rows: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, scaled by powers of two so that squares can't overflow and cosines are unchanged."""
    vectors = lists_to_matrix(rows["embedding"]).astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _calibrate_candidate_count(
    shard: _Shard, signatures: np.ndarray, settings: IndexSettings
) -> int:
    """Return the number of candidates needed to reach the target recall on a sample of the shard's rows."""
    all_rows = np.arange(len(signatures))
    sample_rows = np.random.default_rng(settings.seed).permutation(all_rows)[
        : settings.probes
    ]
    ground_truth = [
        shard.best(all_rows, shard.vectors[row], shard.ids[row], settings.k)[0]
        for row in sample_rows
    ]
    required_hits, n_candidates = (
        settings.target_recall * sum(map(len, ground_truth)),
        16 * settings.k,
    )
    while n_candidates < len(all_rows):
        candidate_ids = (
            shard.ids[shard.candidates(signatures[row], n_candidates)]
            for row in sample_rows
        )
        if (
            sum(
                np.isin(ids, true_ids).sum()
                for ids, true_ids in zip(candidate_ids, ground_truth)
            )
            >= required_hits
        ):
            break
        n_candidates += n_candidates // 2
    return n_candidates
