"""Cluster unit vectors into cells and compare them per cell in tasks of bounded size.

``vectors`` is always a DataFrame of ``id`` and ``vector``. Each vector is indexed in one cell and
may probe several as a query. It is compared only with the candidates indexed in the probed cells.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, pmod

from pricelake.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 32_768

# Query indices and candidate indices within a tile, and the matrix of their dot products.
SimilarityBlock = tuple[np.ndarray, np.ndarray, np.ndarray]

_MATRIX_ROWS = 2048
_MIN_CELL_GROUPS = 8


def as_matrix(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a matrix with one row per vector."""
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def fit_centroids(vectors: DataFrame, num_vectors: int) -> np.ndarray:
    """Fit about ``sqrt(num_vectors)`` unit-length centroids on all vectors.

    Centroids only guide the search, so a few k-means iterations are enough.
    """
    num_cells = max(2, math.isqrt(num_vectors))
    features = vectors.select(array_to_vector(col("vector")).alias("features"))
    model = KMeans(k=num_cells, initMode="random", maxIter=4, seed=0).fit(features)
    centroids = np.array(model.clusterCenters())
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.unique(centroids / np.where(norms > 0, norms, 1), axis=0)


def assign_cells(
    vectors: DataFrame, select_cells: Callable[[np.ndarray], Iterable[np.ndarray]]
) -> DataFrame:
    """Return a row per ``id`` and ``cell`` from ``select_cells``, with its position in ``stop``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                cells = pa.array(
                    list(select_cells(as_matrix(chunk))), pa.list_(pa.int64())
                )
                yield pa.record_batch({"id": chunk["id"], "cells": cells})

    cell_lists = materialize(
        vectors.mapInArrow(assign_batches, "id STRING, cells ARRAY<BIGINT>")
    )
    return cell_lists.selectExpr("id", "posexplode(cells) AS (stop, cell)")


def compare_in_tiles(
    vectors: DataFrame,
    probes: DataFrame,
    assignments: DataFrame,
    reduce_tile: Callable[
        [pa.ChunkedArray, pa.ChunkedArray, Iterator[SimilarityBlock]], pa.Table
    ],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute dot products between each cell's queries and candidates, and reduce them per tile.

    Cells are grouped by ``district``, so a vector is shuffled once per group rather than per cell.
    Each group is split into tiles of at most about ``tile_rows`` queries and as many candidates.
    ``reduce_tile`` receives a tile's query ids, sorted candidate ids and similarity blocks.
    """
    num_groups = max(
        _MIN_CELL_GROUPS, math.ceil(1.25 * assignments.count() / tile_rows)
    )
    memberships = materialize(
        probes.selectExpr("id", "cell", "true AS is_visitor")
        .unionByName(assignments.selectExpr("id", "cell", "false AS is_visitor"))
        .groupBy("id", "is_visitor", pmod("cell", lit(num_groups)).alias("district"))
        .agg(collect_list("cell").alias("cells"))
    )
    grids = memberships.groupBy("district").agg(
        expr(f"ceil(greatest(1, count_if(is_visitor)) / {tile_rows}) AS height"),
        expr(f"ceil(greatest(1, count_if(NOT is_visitor)) / {tile_rows}) AS width"),
    )
    # In a group's tile grid, replicate each query across a row and each candidate down a column.
    tile_ids = """IF(is_visitor,
        transform(sequence(0, width - 1), x -> pmod(xxhash64(id), height) * width + x),
        transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(id), width)))"""
    tiled = (
        memberships.join(grids, "district")
        .join(vectors, "id")
        .selectExpr(
            "district",
            f"explode({tile_ids}) AS tile",
            "id",
            "vector",
            "cells",
            "is_visitor",
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_visitor"])
        candidates = tile.filter(pc.invert(tile["is_visitor"])).sort_by("id")
        return reduce_tile(
            queries["id"], candidates["id"], _similarity_blocks(queries, candidates)
        )

    return tiled.groupBy("district", "tile").applyInArrow(compare_tile, schema)


def _similarity_blocks(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[SimilarityBlock]:
    query_idx = _positions_by_cell(queries)
    candidate_idx = _positions_by_cell(candidates)
    shared_cells = query_idx.keys() & candidate_idx.keys()
    if not shared_cells:
        return
    left = as_matrix(queries)
    right = as_matrix(candidates)
    for cell in shared_cells:
        for rows in _iter_chunks(query_idx[cell]):
            for columns in _iter_chunks(candidate_idx[cell]):
                yield rows, columns, left[rows] @ right[columns].T


def _positions_by_cell(table: pa.Table) -> dict[int, np.ndarray]:
    cells = pc.list_flatten(table["cells"]).to_numpy()
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    positions = pc.list_parent_indices(table["cells"]).to_numpy()[order]
    return dict(zip(unique_cells, np.split(positions, starts[1:])))


def _iter_chunks(rows: np.ndarray | pa.RecordBatch) -> Iterator:
    return (
        rows[start : start + _MATRIX_ROWS]
        for start in range(0, len(rows), _MATRIX_ROWS)
    )
