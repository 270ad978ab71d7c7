"""Test nearest neighbours and correlated asset groups against a brute-force correlation matrix."""

import numpy as np
import pyarrow as pa
import pytest

from pricelake.functions.times import DAY
from pricelake.operators.components import connected_components
from pricelake.operators.linking import find_spanning_links
from pricelake.operators.neighbours import nearest_neighbours
from pricelake.queries import analytics
from pricelake.queries import shared_sql as sql
from pricelake.queries.inputs import CLOCK
from tests.compare import connect_duckdb
from tests.made_up import collect_sorted, write_tables


def compute_correlations(data_dir):
    returns = (
        connect_duckdb(data_dir)
        .sql(sql.RETURNS)
        .select("*, DATE '2024-01-30' - quote_date AS age")
    )
    pivoted = returns.df().pivot(index="coin_id", columns="age", values="log_return")
    pivoted = pivoted.reindex(columns=range(90))
    pivoted = pivoted[pivoted.count(axis=1) >= 60].fillna(0)
    pivoted = pivoted[pivoted.min(axis=1) < pivoted.max(axis=1)]
    return list(pivoted.index), np.corrcoef(pivoted.to_numpy())


def brute_force_groups(ids, similarity, threshold=0.9):
    roots = np.arange(len(ids))
    while (
        roots
        != (new_roots := np.where(similarity >= threshold, roots, len(ids)).min(1))
    ).any():
        roots = new_roots
    return [
        (asset, ids[root], int((roots == root).sum()))
        for asset, root in zip(ids, roots)
    ]


def check_and_compute_recall(actual, ids, similarity, k=5):
    """Validate the ranks, uniqueness and similarity scores in ``actual``, then return recall@k."""
    index = {asset: position for position, asset in enumerate(ids)}
    hits = []
    ranks = range(1, min(k, len(ids) - 1) + 1)
    assert [row[:2] for row in actual] == [
        (asset, rank) for asset in ids for rank in ranks
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        {(asset, neighbour) for asset, _, neighbour, _ in actual if asset != neighbour}
    ) == len(actual)
    for asset, _, neighbour, score in actual:
        assert score == pytest.approx(
            similarity[index[asset], index[neighbour]], abs=1e-12
        )
        hits.append(
            (np.delete(similarity[index[asset]], index[asset]) > score + 1e-12).sum()
            < k
        )
    return np.mean(hits)


@pytest.fixture(scope="module")
def few_assets(tmp_path_factory):
    """Duplicate, inverse and constant series, plus series at and just below the minimum length."""
    walk = np.random.default_rng(0).normal(0, 0.05, (2, 95)).cumsum(axis=1)
    series = {
        "a": walk[0],
        "A": walk[0],
        "a ": walk[0] + 3,
        "mirror": -walk[0],
        "flat": 0 * walk[0],
    }
    series |= {"enough": walk[1][:61], "short": walk[0][:60]}
    history = [
        (asset, CLOCK - (age + 1) * DAY, float(np.exp(log_price)), None)
        for asset, log_prices in series.items()
        for age, log_price in enumerate(log_prices)
    ]
    invalid_rows = [
        ("a", CLOCK - DAY / 2, None, None),
        ("a", CLOCK - DAY / 3, 0.0, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("few"), bronze_history=history * 2 + invalid_rows
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Unit vectors, a third of them near-duplicates, with an arc connected only transitively."""
    rng = np.random.default_rng(1)
    base_vector = rng.normal(size=30)
    noise = rng.normal(size=(200, 30))
    near_duplicates = base_vector + noise * rng.uniform(0, 0.6, (200, 1))
    angles = np.arange(9) * np.arccos(0.9001)
    arc = np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 28)))
    background = rng.normal(size=(200, 30))
    matrix = np.vstack(
        [
            near_duplicates,
            arc,
            background,
            background + rng.normal(0, 0.48, background.shape),
        ]
    )
    matrix = rng.permutation(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    ids = [f"{i:03}" for i in range(len(matrix))]
    vectors_df = spark.createDataFrame(pa.table({"id": ids, "vector": list(matrix)}))
    return vectors_df, ids, matrix @ matrix.T


@pytest.mark.parametrize("tables", ["few_assets", "larger_tables"])
def test_comovement_groups_match_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_groups(*compute_correlations(data_dir))
    assert collect_sorted(analytics.comovement_groups(spark, data_dir)) == expected
    assert max(size for _, _, size in expected) >= 3


@pytest.mark.parametrize("tables", ["few_assets", "sample_tables", "larger_tables"])
def test_similar_assets_has_high_recall(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        check_and_compute_recall(
            collect_sorted(analytics.similar_assets(spark, data_dir)),
            *compute_correlations(data_dir),
        )
        >= 0.95
    )


def test_full_recall_is_exact_even_with_cells_split_into_tiles(crowd):
    vectors_df, ids, similarity = crowd
    neighbours_df = nearest_neighbours(vectors_df, 5, recall=1, tile_rows=150)
    rows = collect_sorted(neighbours_df.select("id", "place", "other_id", "similarity"))
    assert check_and_compute_recall(rows, ids, similarity) == 1


def test_spanning_links_preserve_components_in_dense_cells(crowd):
    vectors_df, ids, similarity = crowd
    edges_df = find_spanning_links(vectors_df, 0.9, tile_rows=64)
    expected = [
        (node, root)
        for node, root, _ in brute_force_groups(ids, similarity)
        if node != root
    ]
    assert collect_sorted(connected_components(edges_df)) == expected


def test_link_count_is_linear_for_duplicate_vectors(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "string(id) AS id", "array(0.6D, 0.8D) AS vector"
    )
    assert find_spanning_links(duplicates_df, 0.9, tile_rows=100).count() <= 3000
