"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame

from rigsight.operators.groups import join_summary, summarize
from rigsight.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges from ``node`` to ``root``, map each node to the smallest node in its component.

    The smallest node itself has no output row. Path lengths shrink geometrically with each iteration,
    and a node's neighbours are only ever aggregated, so high-degree nodes are safe.
    """
    oriented_edges = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = scratch.store(oriented_edges.distinct())
        parents = scratch.store(
            summarize(edges, ["node"], parent="min(root)", n_parents="count(*)")
        )
        grandparents = parents.selectExpr("node AS root", "parent AS grandparent")
        with_grandparent = scratch.store(
            join_summary(edges, grandparents, ["root"], "left")
        )
        if (
            not with_grandparent.filter("grandparent IS NOT NULL").count()
            and not parents.filter("n_parents > 1").count()
        ):
            return edges
        large_stars = with_grandparent.selectExpr(
            "node", "coalesce(grandparent, root) AS root"
        )
        with_min_root = join_summary(
            large_stars, summarize(large_stars, ["node"], lowest="min(root)"), ["node"]
        )
        oriented_edges = with_min_root.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
