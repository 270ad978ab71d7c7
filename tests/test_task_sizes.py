"""Task count, not task size, must scale with asset count, regardless of shuffle partition config."""

import random

import pytest

from pricelake.functions.times import HOUR
from pricelake.operators.slicing import HEAVY_ROWS_SETTING
from pricelake.queries import analytics, monitoring
from pricelake.queries.inputs import CLOCK, LEADER
from tests import made_up
from tests.compare import assert_matches_sql

HEAVY_ROWS = 500
QUOTES_PER_ASSET = 40


@pytest.fixture(scope="module")
def narrow_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(HEAVY_ROWS_SETTING, str(HEAVY_ROWS))
    return session


@pytest.fixture(scope="module")
def small_and_large(tmp_path_factory):
    """Write synthetic hourly quotes for one skewed asset plus 200 or 1,600 non-skewed assets."""
    rng = random.Random(4)

    def write_dataset(num_assets: int) -> str:
        quote_counts = {f"a{index}": QUOTES_PER_ASSET for index in range(num_assets)}
        history_rows = [
            (asset, CLOCK - hours_ago * HOUR, rng.uniform(1, 9), 1.0)
            for asset, num_quotes in (quote_counts | {LEADER: 2 * HEAVY_ROWS}).items()
            for hours_ago in range(num_quotes)
        ]
        live_rows = [
            made_up.live_row(asset, ts, 2 * price)
            for asset, ts, price, _ in history_rows[::9]
        ]
        data_dir = tmp_path_factory.mktemp("assets")
        return made_up.write_tables(
            data_dir, bronze_live=live_rows, bronze_history=history_rows
        )

    return write_dataset(200), write_dataset(1600)


def get_shuffle_bytes_per_task(node):
    """Yield the shuffle read bytes of each task under a node of an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AQEShuffleReadExec":
        specs = node.partitionSpecs()
        yield from (
            specs.apply(index).dataSize().get() for index in range(specs.size())
        )
    elif node_type == "ShuffleQueryStageExec":
        yield from node.mapStats().get().bytesByPartitionId()
    if node_type.endswith("QueryStageExec"):
        yield from get_shuffle_bytes_per_task(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from get_shuffle_bytes_per_task(children.apply(index))


@pytest.mark.parametrize(
    "module, name",
    [
        (analytics, "moving_average_true_24h"),
        (analytics, "price_change_true_24h"),
        (monitoring, "source_reconciliation"),
        (analytics, "crossover_backtest"),
        (analytics, "max_drawdown"),
    ],
)
def test_task_size_stays_bounded_with_8x_assets(
    narrow_session, small_and_large, module, name
):
    def measure_max_task_bytes(data_dir: str) -> int:
        result_df = getattr(module, name)(narrow_session, data_dir)
        assert_matches_sql(result_df, getattr(module, f"{name.upper()}_SQL"), data_dir)
        return max(
            get_shuffle_bytes_per_task(
                result_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )

    small_max_bytes, large_max_bytes = map(measure_max_task_bytes, small_and_large)
    assert large_max_bytes < 3 * small_max_bytes


def write_hourly_history(data_dir, **prices_by_asset: list[float]) -> str:
    """Write input tables with each asset's given prices at hourly intervals."""
    history_rows = [
        (asset, CLOCK - (len(prices) - index) * HOUR, price, 1.0)
        for asset, prices in prices_by_asset.items()
        for index, price in enumerate(prices)
    ]
    return made_up.write_tables(data_dir, bronze_history=history_rows)


def test_drawdown_task_size_stays_bounded_as_pegged_asset_history_grows(
    narrow_session, tmp_path
):
    def measure_max_task_bytes(num_dips: int) -> int:
        rng = random.Random(5)
        pegged_prices = [
            price for _ in range(num_dips) for price in (1.0, rng.uniform(0.9, 1.0))
        ]
        data_dir = write_hourly_history(tmp_path / str(num_dips), pegged=pegged_prices)
        result_df = analytics.max_drawdown(narrow_session, data_dir)
        assert_matches_sql(result_df, analytics.MAX_DRAWDOWN_SQL, data_dir)
        return max(
            get_shuffle_bytes_per_task(
                result_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )

    assert measure_max_task_bytes(8000) < 3 * measure_max_task_bytes(1000)


def test_drawdown_finds_recovery_in_any_time_slice(narrow_session, tmp_path):
    baseline_prices = [10.0, 9.0] * 250
    low_prices = [8.0] * 1000
    data_dir = write_hourly_history(
        tmp_path,
        at_once=[*baseline_prices, 2.0, 10.0, *low_prices, *baseline_prices],
        much_later=[*baseline_prices, 2.0, *low_prices, 11.0, 12.0, *baseline_prices],
        never=[*baseline_prices, *baseline_prices, 2.0, *low_prices],
        flat=[1.0] * 2000,
        rising=[1.0 + step for step in range(2000)],
    )
    result_df = analytics.max_drawdown(narrow_session, data_dir)
    assert_matches_sql(result_df, analytics.MAX_DRAWDOWN_SQL, data_dir)
    recovered_rows = [row for row in result_df.collect() if row.recovered_at]
    recovery_durations = {
        row.coin_id: row.recovered_at - row.trough_at for row in recovered_rows
    }
    assert recovery_durations == {"at_once": HOUR, "much_later": 1001 * HOUR}
