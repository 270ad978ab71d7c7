"""Skew-resistant operators must match their reference implementations and balance task load."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from pricelake import schemas
from pricelake.analytics import market
from pricelake.functions.times import (
    EPOCH,
    MILLISECOND,
    SECOND,
    from_epoch,
    timestamp_literal,
)
from pricelake.layers.bronze import filter_by_assets
from pricelake.operators import slicing
from pricelake.operators.components import connected_components
from pricelake.operators.ranking import BLOCK_COL, add_row_number, sort_into_blocks
from pricelake.operators.series import RunningAggregate, Series, Lookback
from pricelake.operators.smoothing import exponential_average
from pricelake.queries import analytics
from pricelake.queries import shared_sql as sql
from tests.compare import assert_same_rows, connect_duckdb
from tests.made_up import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")

SORT_COLUMNS = ("coin_id", "observed_at")


@pytest.fixture
def prices(spark):
    """Skewed prices: two hot keys dense at different times, a hot timestamp, and two small keys."""
    rng = random.Random(1)

    def make_quotes(asset, count, start, end):
        return [
            (
                asset,
                EPOCH + rng.randrange(start, end) * SECOND,
                float(rng.randrange(1, 99)),
            )
            for _ in range(count)
        ]

    rows = make_quotes("early", 1500, -500, 1500) + make_quotes("early", 20, 1500, 9000)
    rows += make_quotes("late", 900, 8000, 9000) + make_quotes("late", 15, 0, 8000)
    rows += (
        make_quotes("late", 600, 8500, 8501)
        + make_quotes("light", 90, 0, 9000)
        + make_quotes("lone", 1, 0, 9)
    )
    return make_df(spark, schemas.PRICES, rows)


def reference_series_and_window(prices):
    deduped_df = prices.groupBy(*SORT_COLUMNS).agg(F.max("price").alias("price"))
    return deduped_df, Window.partitionBy("coin_id").orderBy("observed_at")


def with_total(rows, in_order):
    return rows.withColumn("total", F.sum("price").over(in_order.rowsBetween(-24, 0)))


def test_trailing_windows_span_slice_boundaries(prices):
    series = Series.of(prices, ["price"])
    assert collect_sorted(series.heavy.select("coin_id").distinct()) == [
        ("early",),
        ("late",),
    ]
    assert series.slicing.crowded
    expected_df = with_total(*reference_series_and_window(prices))
    assert_same_rows(
        series.trailing(24, with_total).rows().toArrow(), expected_df.toArrow()
    )


def test_lookback_retains_only_rows_needed_by_windows(prices):
    in_range = col("observed_at") > timestamp_literal(EPOCH + 8503 * SECOND)
    series = Series.of(prices, ["price"], warm_up=Lookback(in_range, 24))
    expected_df = with_total(*reference_series_and_window(prices)).where(in_range)
    actual_df = series.trailing(24, with_total).rows().where(in_range)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())

    lookback_counts = dict(
        series.rows().where(~in_range).groupBy("coin_id").count().collect()
    )
    assert (lookback_counts["light"], lookback_counts["lone"]) == (24, 1)
    assert (
        max(lookback_counts["early"], lookback_counts["late"])
        <= 24 * prices.rdd.getNumPartitions()
    )
    assert collect_sorted(series.heavy.select("coin_id").distinct()) == [("late",)]


def test_slice_count_is_not_limited_by_quantile_count(prices, monkeypatch):
    monkeypatch.setattr(slicing, "QUANTILES", 4)
    early_df = prices.where("coin_id = 'early'")
    series = Series.of(early_df, ["price"])
    assert (
        len(series.slicing.cuts)
        <= 5
        < series.heavy.select(slicing.SLICE).distinct().count() / 4
    )
    expected_df = with_total(*reference_series_and_window(early_df))
    assert_same_rows(
        series.trailing(24, with_total).rows().toArrow(), expected_df.toArrow()
    )


def test_filter_by_assets_splits_hot_key_without_broadcast(spark):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 90_000, 1, 12).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) coin_id", "id"
    )
    tracked_df = session.range(90_000).selectExpr("string(id) AS coin_id")
    filtered_pdf = (
        filter_by_assets(df, tracked_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    hot_rows_per_task = filtered_pdf.task[filtered_pdf.coin_id == "0"].value_counts()
    assert (
        len(filtered_pdf) == 90_000
        and hot_rows_per_task.max() < hot_rows_per_task.sum() / 2
    )


def test_running_aggregates_span_slices_in_both_directions(prices):
    price = col("price")
    series = Series.of(prices, ["price"]).running(
        so_far=RunningAggregate(F.sum, price),
        high_before=RunningAggregate(F.max, price, exclusive=True),
        to_come=RunningAggregate(F.sum, price, backward=True),
    )
    deduped_df, window = reference_series_and_window(prices)
    expected_df = deduped_df.withColumns(
        {
            "so_far": F.sum(price).over(window),
            "high_before": F.max(price).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "to_come": F.sum(price).over(
                window.rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(series.rows().toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("millis", ["id", "0", "IF(id % 2 = 0, 5, id)"])
def test_hot_key_is_distributed_across_partitions(spark, millis):
    spark.conf.set("spark.pricelake.heavyAssetRows", "3000")
    df = spark.range(0, 60_000, numPartitions=6).select(
        lit("leader").alias("coin_id"),
        from_epoch(expr(millis), MILLISECOND).alias("observed_at"),
        expr("double(id) AS price"),
    )
    hot_key_df = Series.of(df, ["price"]).trailing(24, with_total).heavy
    partition_ids_df = hot_key_df.select(spark_partition_id())
    assert max(Counter(partition_ids_df.collect()).values()) < 12_000
    assert largest_shuffle_partition(partition_ids_df) < 12_000 * 16


def largest_shuffle_partition(executed_df) -> int:
    """Return the size in bytes of an executed DataFrame's largest final-stage shuffle partition."""
    leaves = (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    stages = [leaves.apply(index) for index in range(leaves.size())]
    return max(max(stage.mapStats().get().bytesByPartitionId()) for stage in stages)


def assert_matches_recurrence(smoothed_df, quotes, alpha):
    expected, ema = [], {}
    for asset, ts, price in sorted(quotes):
        ema[asset] = price * alpha + ema.get(asset, price) * (1 - alpha)
        expected.append((asset, ts, price, pytest.approx(ema[asset], rel=1e-12, abs=0)))
    assert collect_sorted(smoothed_df) == expected


@pytest.mark.parametrize("weight", [1 / 13, 0.001, 1.0])
def test_parallel_ema_matches_sequential_recurrence(prices, weight):
    smoothed = exponential_average(Series.of(prices, ["price"]), "price", weight, "ema")
    assert_matches_recurrence(
        smoothed.rows(), collect_sorted(reference_series_and_window(prices)[0]), weight
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_ema_query_matches_sequential_recurrence(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    quotes = connect_duckdb(data_dir).sql(
        f"SELECT coin_id, observed_at, price FROM ({sql.VALID_SERIES})"
    )
    smoothed_df = analytics.exponential_moving_average(spark, data_dir)
    assert_matches_recurrence(smoothed_df, quotes.fetchall(), 1 / 13)


def test_row_numbers_are_consecutive_across_blocks_when_most_rows_tie(spark):
    df = spark.range(5000).selectExpr("id", "IF(id % 10 = 0, id, NULL) AS size")
    order_by = [desc_nulls_last("size"), "id"]
    block_sizes_df = sort_into_blocks(df, order_by).groupBy(BLOCK_COL).count()
    assert max(size for _, size in block_sizes_df.collect()) < 1500
    expected_df = df.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    assert collect_sorted(add_row_number(df, order_by, "place")) == collect_sorted(
        expected_df
    )


def test_capped_weights_match_iterative_redistribution(spark):
    rng = random.Random(2)
    caps = np.array([float(2 ** rng.randrange(40)) for _ in range(400)])
    rows = [(EPOCH.date(), f"{i:03}", cap) for i, cap in enumerate(caps)]
    schema = schemas.schema(
        quote_date=schemas.DATE, coin_id=schemas.TEXT, market_cap=schemas.DOUBLE
    )

    weights = caps / caps.sum()
    max_weight = 5 / len(caps)
    while weights.max() > max_weight:
        uncapped = weights < max_weight
        weights = np.where(
            uncapped,
            caps * (1 - max_weight * (~uncapped).sum()) / caps[uncapped].sum(),
            max_weight,
        )
    actual = [
        row[-1]
        for row in collect_sorted(
            market.compute_capped_weights(make_df(spark, schema, rows))
        )
    ]
    np.testing.assert_allclose(actual, weights, rtol=1e-9)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = [f"c{i:03}" for i in range(120)]
    random.Random(3).shuffle(chain)
    spokes = [f"s{i:02}" for i in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *(("z", spoke) for spoke in spokes * 2),
        ("self", "self"),
    ]
    schema = schemas.schema(id=schemas.TEXT, other_id=schemas.TEXT)
    expected = dict.fromkeys(sorted(chain)[1:], "c000") | dict.fromkeys(
        [*spokes[1:], "z"], "s00"
    )
    assert collect_sorted(
        connected_components(make_df(spark, schema, edges))
    ) == sorted(expected.items())
