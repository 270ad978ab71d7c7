"""Report tests on synthetic series small enough to verify by hand."""

from math import log

import pytest

from pricelake.functions.times import DAY, HOUR
from pricelake.queries import analytics, monitoring
from pricelake.queries.inputs import CLOCK
from tests.made_up import live_row, collect_sorted, write_tables


def write_daily_tables(data_dir, **closes):
    """Write daily closes per asset, ending on the day before CLOCK; None marks a missing day."""
    history = [
        (asset, CLOCK - age * DAY, price, price)
        for asset, prices in closes.items()
        for age, price in enumerate(reversed(prices), 1)
    ]
    return write_tables(data_dir, bronze_history=history)


def test_stale_asset_has_null_returns_and_high_price_excludes_spikes(spark, tmp_path):
    spiked = [8.0, 8.0, 80.0, 8.0, 12.5, 8.0, 8.0, 10.0]
    data_dir = write_daily_tables(tmp_path, dead=[4.0] * 20 + [None] * 9, spiked=spiked)
    returns_df = analytics.period_returns(spark, data_dir).select(
        "coin_id",
        "change_1d_pct",
        "change_7d_pct",
        "high_price",
        "below_high_pct",
        "spikes",
    )
    assert collect_sorted(returns_df) == [
        ("dead", None, None, 4.0, 0.0, 0),
        ("spiked", 25.0, 25.0, 12.5, pytest.approx(20), 1),
    ]


def test_peg_stability_ignores_spikes_but_detects_sustained_depeg(spark, tmp_path):
    pegged = [1.0] * 20
    data_dir = write_daily_tables(
        tmp_path, held=[*pegged, 10.0, *pegged], lost=pegged * 2 + [0.125] * 3
    )
    stability_df = analytics.peg_health(spark, data_dir)
    metrics_df = stability_df.select(
        "coin_id", "days", "days_off_peg", "worst_deviation_pct", "spikes"
    )
    assert collect_sorted(metrics_df) == [
        ("held", 40, 0, 0.0, 1),
        ("lost", 43, 3, 87.5, 0),
    ]


def test_concentration_of_three_assets(spark, tmp_path):
    data_dir = write_daily_tables(tmp_path, a=[2.0], b=[1.0], c=[1.0])
    row = analytics.market_concentration(spark, data_dir).first()
    assert row[1:] == (3, 4.0, 50.0, 0.375, pytest.approx(8 / 3))


def test_moving_average_spans_for_quotes_three_hours_apart(spark, tmp_path):
    live = [live_row("a", CLOCK - 3 * age * HOUR, 1.0) for age in range(30)]
    audit_df = monitoring.average_span_audit(
        spark, write_tables(tmp_path, bronze_live=live)
    )
    # The first 4 windows span under 12 hours; from the 18th onward they span over 48 hours.
    assert collect_sorted(audit_df) == [("a", 30, 4 + 13, 0.0, 72.0, 72.0)]


def test_orders_fill_at_next_quote_after_crossover(spark, tmp_path):
    data_dir = write_daily_tables(
        tmp_path,
        late=[10.0, 8.0, 12.0],
        rising=[1.0, 2.0, 4.0],
        twice=[10.0, 8.0, 12.0, 16.0, 2.0, 4.0, 20.0, 25.0, 50.0],
    )
    late, rising, twice = (
        row[1:] for row in collect_sorted(analytics.crossover_backtest(spark, data_dir))
    )
    assert late == pytest.approx((0, 0, 0, log(1.2), -log(1.2)))
    assert rising == pytest.approx((0, 0, 0, log(4), -log(4)))
    assert twice == pytest.approx((2, 1, log(4 / 16 * 50 / 25), log(5), log(0.1)))
