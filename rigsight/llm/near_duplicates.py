"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest and exact verification.

1. Exact duplicates are collapsed into one node before any comparison.
2. Nodes are *neighbours* if they share a prefix of the minimum search length in any tree. Nodes are
   clustered by their lowest neighbour, and large clusters are split into blocks of bounded size.
3. A large cluster is first compared with its most central text. Jaccard distance is a metric, so texts
   close enough to the centre form a *core* whose members are linked without pairwise comparison.
4. A *tile* is one block, or a pair of blocks that contain neighbours, and receives only the texts it needs.
   Each tile searches its tries, verifies the candidates exactly, and emits link counts and a spanning
   forest. Every pair belongs to one core or one tile, and pairs are never materialised as rows.
5. Cores and spanning forests are merged into duplicate classes using connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rigsight.kernels.arrays import lists_to_matrix, group_indices_by_key, to_lists
from rigsight.llm import minhash
from rigsight.llm.components import connected_components
from rigsight.llm.corpus import (
    TEXT_DIGEST,
    repartition_single_file,
    restore_original_columns,
    nest_original_columns,
)
from rigsight.llm.minhash import TRIE_DEPTH, JoinSettings
from rigsight.llm.words import iter_text_slices
from rigsight.operators.groups import join_summary, summarize
from rigsight.workspace import Scratch, store, task_count

# A block is split once it has more texts or shingles than this.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 19

_NO_CORE = -1

_LINK_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Add each document's ``class_id``, its ``n_links`` to other documents, and the ``class_size``.

    A class is a connected component of linked documents, identified by its smallest ``doc_id``. Words are
    case-insensitive runs of letters and digits. A text shorter than a shingle counts as one shingle. Identical
    texts are always linked, including duplicate rows and texts without words; null texts are never linked.
    Ids are not used for linking, so they may be null or duplicated.
    """
    rows = join_summary(
        nest_original_columns(docs, digest=TEXT_DIGEST),
        find_linked_texts(docs, settings),
        ["digest"],
        "left",
    )
    return restore_original_columns(
        rows,
        class_id="coalesce(class_id, original.doc_id)",
        n_links="coalesce(n_links, 0)",
        class_size="coalesce(class_size, 1)",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each :func:`jaccard_join` class."""
    rows = join_summary(
        nest_original_columns(docs, digest=TEXT_DIGEST),
        find_linked_texts(docs, settings, count_links=False),
        ["digest"],
        "left",
    )
    representatives = rows.filter(
        "heads_class AND original.doc_id <=> class_id"
    ).dropDuplicates(["digest"])
    return restore_original_columns(
        rows.filter("heads_class IS NULL").unionByName(representatives)
    )


def find_linked_texts(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return the ``digest``, ``n_links``, ``class_id`` and ``class_size`` of each distinct text that has links.

    ``heads_class`` marks the representative of each class. If ``count_links`` is false, the classes are the
    same but ``n_links`` is null. A core then only has to be connected, so it includes every text linked to
    its centre, which leaves far fewer pairs to verify in the tiles.
    """
    rows = docs.filter("text IS NOT NULL").selectExpr(
        "doc_id", "text", f"{TEXT_DIGEST} AS digest"
    )
    core_threshold = (1 + settings.threshold) / 2 if count_links else settings.threshold
    with Scratch(docs.sparkSession) as scratch:
        nodes = scratch.store(_compute_signatures(rows, settings))
        bucket_entries = _find_shared_prefixes(nodes, settings, scratch)
        texts = scratch.store(_get_candidate_texts(rows, nodes, bucket_entries))
        cores = scratch.store(
            _find_cluster_cores(texts, core_threshold, settings, scratch)
        )
        routes = scratch.store(
            _assign_blocks(
                bucket_entries,
                texts.join(cores.drop("copies"), "node", "left"),
                scratch,
            )
        )
        core_members = join_summary(
            cores, summarize(cores, ["core"], size="sum(copies)"), ["core"]
        ).filter("size > copies")
        links = core_members.selectExpr(
            "node", "core AS root", "size - copies AS n_links"
        )
        links = scratch.store(
            links.unionByName(_verify(texts.join(routes, "node"), settings))
        )
        members = scratch.store(
            nodes.join(summarize(links, ["node"], near="sum(n_links)"), "node", "left")
            .filter("copies > 1 OR near IS NOT NULL")
            .join(connected_components(links, scratch), "node", "left")
            .selectExpr(
                "digest",
                "doc_id",
                "copies",
                "coalesce(near, 0) AS near",
                "coalesce(root, node) AS root",
            )
        )
        representative_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, digest))"
        classes = summarize(
            members, ["root"], head=representative_expr, class_size="sum(copies)"
        )
        return store(
            join_summary(members, classes, ["root"]).selectExpr(
                "digest",
                f"if({count_links}, copies - 1 + near, NULL) AS n_links",
                "head.doc_id AS class_id",
                "class_size",
                "digest = head.digest AS heads_class",
            )
        )


def _compute_signatures(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one ``node`` per distinct text, with its smallest ``doc_id``, number of ``copies`` and trie ``paths``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, counts = minhash.hash_shingles(
                batch["text"], settings.shingle_words
            )
            signature_columns = {
                "n_shingles": counts,
                "paths": to_lists(
                    minhash.compute_trie_paths(shingles, counts, settings)
                ),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": batch["digest"]}
                | signature_columns
            )

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, digest binary, n_shingles bigint, paths array<bigint>"
    first_aggs = {name: f"first({name})" for name in ("n_shingles", "paths")}
    signatures = repartition_single_file(rows).mapInArrow(hash_batches, schema)
    texts = summarize(
        signatures, ["digest"], doc_id="min(doc_id)", copies="count(*)", **first_aggs
    )
    return texts.selectExpr("monotonically_increasing_id() AS node", "*")


def _find_shared_prefixes(
    nodes: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Materialise one row per ``node`` and shared prefix, with the LSH ``bucket``, its ``size`` and ``lowest`` node."""
    prefix = f"shiftrightunsigned(path, {8 * (TRIE_DEPTH - settings.shortest_prefix)})"
    paths = nodes.filter("n_shingles > 0").selectExpr(
        "node", "posexplode(paths) AS (tree, path)"
    )
    bucket_entries = paths.selectExpr("node", f"xxhash64(tree, {prefix}) AS bucket")
    shared_buckets = summarize(
        bucket_entries, ["bucket"], lowest="min(node)", size="count(*)"
    ).filter("size > 1")
    return scratch.store(
        join_summary(bucket_entries, scratch.store(shared_buckets), ["bucket"])
    )


def _get_candidate_texts(
    rows: DataFrame, nodes: DataFrame, bucket_entries: DataFrame
) -> DataFrame:
    """Return nodes that have neighbours, with their ``text``, lowest neighbour as ``anchor``, and ``centrality``."""
    candidates = summarize(
        bucket_entries, ["node"], anchor="min(lowest)", centrality="sum(size)"
    ).join(nodes, "node")
    # Also matching on the id leaves one row per text, which avoids shuffling many duplicates to one partition.
    matched = join_summary(
        rows.withColumnRenamed("doc_id", "own_id"), candidates, ["digest"]
    ).filter("own_id <=> doc_id")
    return matched.drop("own_id", "doc_id", "digest").dropDuplicates(["node"])


def _block_count_expr() -> str:
    return (
        f"ceil(greatest(count(*) / {BLOCK_TEXTS}, sum(n_shingles) / {BLOCK_SHINGLES}))"
    )


def _find_cluster_cores(
    texts: DataFrame, core_threshold: float, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Return members of large clusters with at least ``core_threshold`` similarity to the centre node (``core``)."""

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            for _, indices in group_indices_by_key(batch, ["core"]):
                cluster_texts = pa.concat_arrays(
                    [
                        batch["centre_text"].take(indices[:1]),
                        batch["text"].take(indices),
                    ]
                )
                centre_idx, member_idx = np.split(np.arange(len(cluster_texts)), [1])
                (similarities,) = minhash.jaccard_similarities(
                    cluster_texts, centre_idx, member_idx, settings.shingle_words
                )
                yield batch.select(["node", "copies", "core"]).take(
                    indices[similarities >= core_threshold]
                )

    clusters = summarize(
        texts,
        ["anchor"],
        core="max_by(node, struct(centrality, node))",
        n_blocks=_block_count_expr(),
    )
    centres = join_summary(texts, clusters.filter("n_blocks > 1"), ["anchor"]).filter(
        "node = core"
    )
    members = join_summary(
        texts,
        scratch.store(centres.selectExpr("anchor", "core", "text AS centre_text")),
        ["anchor"],
    )
    members = members.select("node", "copies", "core", "text", "centre_text")
    return members.mapInArrow(
        filter_core_members, "node bigint, copies bigint, core bigint"
    )


def _assign_blocks(
    bucket_entries: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each node's ``block`` and the blocks of its ``neighbours`` outside its core."""
    members = texts.selectExpr(
        "node", "n_shingles", "anchor", f"coalesce(core, {_NO_CORE}) AS core"
    )
    members = scratch.store(members)
    group_keys = ["anchor", "core"]
    node_blocks = join_summary(
        members,
        summarize(members, group_keys, n_blocks=_block_count_expr()),
        group_keys,
    ).selectExpr(
        "node",
        "core",
        "xxhash64(anchor, core, pmod(xxhash64(node), n_blocks)) AS block",
    )
    assigned_entries = scratch.store(
        bucket_entries.select("node", "bucket").join(node_blocks, "node")
    )
    blocks_by_core = summarize(
        assigned_entries, ["bucket", "core"], blocks="collect_set(block)"
    )
    neighbour_blocks_expr = f"flatten(filter(parties, party -> party.core != core OR core = {_NO_CORE}).blocks) AS blocks"
    neighbour_blocks = summarize(
        blocks_by_core, ["bucket"], parties="collect_list(struct(core, blocks))"
    )
    neighbour_blocks = neighbour_blocks.selectExpr(
        "*", "explode(parties.core) AS core"
    ).selectExpr("bucket", "core", neighbour_blocks_expr)
    node_neighbours = join_summary(
        assigned_entries, neighbour_blocks, ["bucket", "core"]
    )
    return summarize(
        node_neighbours,
        ["node", "block"],
        neighbours="array_distinct(flatten(collect_set(blocks)))",
    )


def _verify(routed: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify candidate pairs per tile, returning each linked node's ``n_links`` to documents and component ``root``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        in_first = tile["block"].to_numpy() == tile["first_block"].to_numpy()
        in_second = tile["block"].to_numpy() == tile["second_block"].to_numpy()
        left = np.flatnonzero(in_first)
        right = np.flatnonzero(in_second)
        is_candidate = minhash.find_candidate_pairs(
            lists_to_matrix(tile["paths"]), left, right, settings
        )
        if in_first.all() and in_second.all():
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return _LINK_SCHEMA.empty_table()
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_candidate = is_candidate[left_mask][:, right_mask]
        similarities = minhash.jaccard_similarities(
            tile["text"].combine_chunks(), left, right, settings.shingle_words
        )
        src, dst = np.nonzero(is_candidate & (similarities >= settings.threshold))
        src = left[src]
        dst = right[dst]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = nodes[minhash.find_component_roots(src, dst, len(nodes))]
        return pa.table(
            [nodes, roots, n_links.astype(np.int64)], schema=_LINK_SCHEMA
        ).filter(n_links > 0)

    tile_keys = {
        "first_block": "least(block, neighbour)",
        "second_block": "greatest(block, neighbour)",
    }
    return (
        routed.selectExpr("*", "explode(neighbours) AS neighbour")
        .selectExpr(
            "node",
            "block",
            "copies",
            "paths",
            "text",
            *(f"{sql} AS {name}" for name, sql in tile_keys.items()),
        )
        .repartition(task_count(routed.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(verify_tile, "node bigint, root bigint, n_links bigint")
    )
