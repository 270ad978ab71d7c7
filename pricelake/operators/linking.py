"""Link unit vectors whose dot product meets a threshold, without materializing all pairs.

Each tile returns a spanning forest of its matches, so a cluster of near-duplicates produces one
link per vector rather than one per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelake.operators.cells import (
    TILE_ROWS,
    SimilarityBlock,
    compare_in_tiles,
    fit_centroids,
    assign_cells,
)
from pricelake.sources.scratch import materialize

_LINK_SCHEMA = "id STRING, other_id STRING"
_TOLERANCE = 1e-6


def find_spanning_links(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (``id``, ``other_id``) links with the same components as the full similarity graph."""
    num_vectors = vectors.count()
    if num_vectors < 2:
        return vectors.sparkSession.createDataFrame([], _LINK_SCHEMA)
    all_probes = plan_probes(vectors, num_vectors, threshold)
    assignments = all_probes.filter("is_home")

    def build_forest(
        query_ids: pa.ChunkedArray,
        candidate_ids: pa.ChunkedArray,
        blocks: Iterator[SimilarityBlock],
    ) -> pa.Table:
        nodes = pa.chunked_array(
            query_ids.chunks + candidate_ids.chunks, query_ids.type
        )
        roots = np.arange(len(nodes))
        for rows, columns, dots in blocks:
            matches = np.nonzero(dots >= threshold)
            left = rows[matches[0]]
            right = len(query_ids) + columns[matches[1]]
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table(
            {"id": nodes.take(non_roots), "other_id": nodes.take(roots[non_roots])}
        )

    anchor_links = _link_to_anchors(
        vectors, assignments, threshold, crowd=tile_rows // 4
    )
    probes = all_probes.join(anchor_links, ["id", "cell"], "left_anti")
    links = compare_in_tiles(
        vectors, probes, assignments, build_forest, _LINK_SCHEMA, tile_rows
    )
    return links.unionByName(anchor_links.drop("cell")).filter("id != other_id")


def plan_probes(vectors: DataFrame, num_vectors: int, threshold: float) -> DataFrame:
    """Assign each vector to its nearest centroid and add probes for cells with a nearby boundary.

    If two similar vectors are in different cells, one of them lies within half their distance of
    the boundary and probes the other's cell, so no pair is missed.
    """
    centroids = fit_centroids(vectors, num_vectors)
    # Keep only the first of any near-duplicate centroids so that a dense cluster shares one cell.
    centroids = centroids[
        ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
    ]
    half_distance = math.sqrt(2 - 2 * threshold) / 2

    def select_probe_cells(matrix: np.ndarray) -> list[np.ndarray]:
        dots = matrix @ centroids.T
        nearest_cells = dots.argmax(axis=1)
        centroid_dists = np.sqrt(
            np.maximum(0, 2 - 2 * centroids[nearest_cells] @ centroids.T)
        )
        is_near = (
            dots.max(axis=1, keepdims=True) - dots
            <= half_distance * centroid_dists + _TOLERANCE
        )
        is_near[np.arange(len(matrix)), nearest_cells] = False
        return [
            np.append(cell, np.flatnonzero(row))
            for cell, row in zip(nearest_cells, is_near)
        ]

    return assign_cells(vectors, select_probe_cells).selectExpr(
        "id", "cell", "stop = 0 AS is_home"
    )


def _link_to_anchors(
    vectors: DataFrame, assignments: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """In cells with more than ``crowd`` vectors, link those close to the cell's anchor to it.

    The anchor, ``other_id``, is the cell's minimum id. Vectors within half the threshold angle of
    it are all pairwise similar, so they can skip probing their own cell. They remain candidates
    there for all other queries.
    """
    anchors = (
        assignments.groupBy("cell")
        .agg(expr("count(*) AS residents"), expr("min(id) AS other_id"))
        .filter(f"residents > {crowd}")
        .join(vectors.selectExpr("id AS other_id", "vector AS anchor"), "other_id")
    )
    dot = (
        "aggregate(zip_with(vector, anchor, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    anchor_threshold = math.cos(math.acos(threshold) / 2) + _TOLERANCE
    links = (
        assignments.join(anchors, "cell")
        .join(vectors, "id")
        .filter(f"{dot} > {anchor_threshold}D")
    )
    return materialize(links.select("id", "cell", "other_id"))
