"""The nearest neighbours of every unit vector, from an inverted-file index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from pricelake.operators.cells import (
    TILE_ROWS,
    SimilarityBlock,
    compare_in_tiles,
    fit_centroids,
    assign_cells,
)

_PAIR_SCHEMA = "id STRING, other_id STRING, similarity DOUBLE"
_BISECTION_STEPS = 14
_MIN_SPREAD = 1e-3


def nearest_neighbours(
    vectors: DataFrame, count: int, recall: float = 0.98, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """``count`` other vectors for each, with their true dot product and their ``place``.

    Each vector visits cells until it expects to have met the share ``recall`` of its true
    neighbours. A recall of 1 visits all and is exact.
    """
    total = vectors.count()
    if total < 2:
        return vectors.sparkSession.createDataFrame([], f"{_PAIR_SCHEMA}, place INT")
    visits, homes = plan_probes(vectors, total, count, recall)

    def best_of_tile(
        ids: pa.ChunkedArray,
        others: pa.ChunkedArray,
        meetings: Iterator[SimilarityBlock],
    ) -> pa.Table:
        # One more than asked for, since a vector also meets itself.
        scores = np.full((len(ids), count + 1), -np.inf)
        partners = np.zeros(scores.shape, dtype=int)
        for rows, columns, dots in meetings:
            improves = dots.max(axis=1) > scores[rows].min(axis=1)
            rows, dots = rows[improves], dots[improves]
            rivals = np.hstack([scores[rows], dots])
            names = np.hstack([partners[rows], np.broadcast_to(columns, dots.shape)])
            best = np.argpartition(-rivals, count, axis=1)[:, : count + 1]
            scores[rows] = np.take_along_axis(rivals, best, axis=1)
            partners[rows] = np.take_along_axis(names, best, axis=1)
        met = np.nonzero(scores > -np.inf)
        pairs = {
            "id": ids.take(met[0]),
            "other_id": others.take(partners[met]),
            "similarity": scores[met].clip(-1, 1),
        }
        return pa.table(pairs)

    return _top_k_pairs(
        compare_in_tiles(vectors, visits, homes, best_of_tile, _PAIR_SCHEMA, tile_rows),
        count,
    )


def _top_k_pairs(pairs: DataFrame, count: int) -> DataFrame:
    closest_first = Window.partitionBy("id").orderBy(desc("similarity"), "other_id")
    placed = pairs.filter("id != other_id").withColumn(
        "place", row_number().over(closest_first)
    )
    return placed.filter(f"place <= {count}")


def plan_probes(
    vectors: DataFrame, total: int, count: int, recall: float
) -> tuple[DataFrame, DataFrame]:
    """The cells that each vector visits, and the one in which it is at home.

    A vector's dot products with a cell's residents scatter about that with their mean, the more
    the looser the cell is. From this each vector works out the score that its neighbours must beat
    and how many of them each cell should hold, and stops where the remaining cells promise little.
    """
    centres = fit_centroids(vectors, total)
    homes = assign_cells(
        vectors, lambda matrix: (matrix @ centres.T).argmax(axis=1)[:, None]
    )
    mean = Summarizer.mean(array_to_vector(col("vector")))
    inhabited = (
        homes.join(vectors, "id").groupBy("cell").agg(F.count("*"), mean).collect()
    )
    cells, sizes, means = map(np.array, zip(*sorted(inhabited)))
    looseness = np.maximum(0, 1 - (means**2).sum(axis=1))
    spreads = np.sqrt(looseness / means.shape[1]) + _MIN_SPREAD
    # No inhabited cell is empty, so this many always hold enough other vectors.
    least_stops = len(cells) if recall >= 1 else count + 1

    def expected_beyond(distance: np.ndarray) -> np.ndarray:
        """Residents that many spreads above their cell's mean, by a closed-form normal tail."""
        return sizes * (
            0.5 - 0.5 * np.tanh(0.7979 * distance * (1 + 0.0447 * distance**2))
        )

    def route(matrix: np.ndarray) -> list[np.ndarray]:
        typical = matrix @ means.T
        bar = np.full((len(matrix), 1), -2.0)
        for step in 2.0 ** (1 - np.arange(_BISECTION_STEPS)):
            beating = expected_beyond((bar + step - typical) / spreads).sum(
                axis=1, keepdims=True
            )
            bar += step * (beating > count + 1)
        distance = (bar - typical) / spreads
        order = np.argsort(distance, axis=1, kind="stable")
        met = np.take_along_axis(expected_beyond(distance), order, axis=1).cumsum(
            axis=1
        )
        stops = np.maximum(least_stops, 1 + (met < recall * met[:, -1:]).sum(axis=1))
        return [cells[own[:stop]] for own, stop in zip(order, stops)]

    return assign_cells(vectors, route), homes
