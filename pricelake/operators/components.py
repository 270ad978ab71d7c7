"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in few iterations even for long chains, never increases the edge count and never
collects a component into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricelake.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` with ``root``, the minimum id in its connected component.

    ``links`` holds edges between ``id`` and ``other_id``. Roots and isolated nodes are omitted.
    """
    edges = materialize(
        links.selectExpr("greatest(id, other_id) AS id", "least(id, other_id) AS root")
        .filter("id != root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    return df.join(edges.groupBy("id").agg(F.min("root").alias("least")), "id", "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("root AS id", "id AS greater")
    return _with_min_neighbour(reversed_edges, edges).selectExpr(
        "greater AS id", "coalesce(least, id) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, edges)
    return edges_with_min.selectExpr(
        "IF(root = least, id, root) AS id", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
