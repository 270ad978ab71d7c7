"""Tests for the silver, gold and serving layers, using cases small enough to verify by hand."""

import random
from datetime import datetime

import pytest

from pricelake import schemas
from pricelake.functions.times import DAY, EPOCH, HOUR, MILLISECOND, SECOND
from pricelake.layers import checks, gold, serving, silver
from pricelake.queries.inputs import CLOCK, open_tables
from tests.made_up import bronze, make_df, live_row, epoch_seconds, collect_sorted


def compute_trends(spark, *points, rules=gold.DEFAULT_RULES):
    tables = bronze(spark, [live_row("a", *point) for point in points])
    trends_df = gold.price_trends(tables, CLOCK, rules)
    return collect_sorted(
        trends_df.select("observed_at", "moving_avg_24h", "pct_change_24h")
    )


def make_gold_df(spark, **market_caps):
    latest_rows = [
        (asset, 1234.5, cap, CLOCK, 1.0, -0.001) for asset, cap in market_caps.items()
    ]
    older_rows = [(asset, 1.0, 50.0, CLOCK - HOUR, 1.0, 0.0) for asset in market_caps]
    return make_df(spark, schemas.GOLD, latest_rows + older_rows)


def test_deduplication_prefers_entire_live_row_only_on_exact_timestamp_match(spark):
    later_ts = CLOCK + 250 * MILLISECOND
    tables = bronze(
        spark,
        live=[live_row("a", CLOCK, 0.0, None), live_row("a", CLOCK, None, 9.0)],
        history=[
            ("a", CLOCK, 11.0, 5.0),
            ("a", later_ts, 12.0, None),
            ("a", later_ts, 12.0, 1.0),
        ],
    )
    assert collect_sorted(silver.deduplicate_quotes(tables.quotes())) == [
        ("a", 0.0, None, CLOCK, "live"),
        ("a", 12.0, 1.0, later_ts, "historical"),
    ]


def test_silver_view_includes_newly_appended_files(spark, tmp_path):
    live_path = str(tmp_path / "live")
    history_path = str(tmp_path / "history")

    def append_quotes(price):
        tables = bronze(
            spark, [live_row("a", CLOCK, price)], [("b", CLOCK, price, None)]
        )
        tables.live.write.mode("append").parquet(live_path)
        tables.history.write.mode("append").parquet(history_path)

    append_quotes(1.0)
    silver.publish_view(spark, live_path, history_path, "growing")
    assert collect_sorted(spark.sql("SELECT price FROM growing")) == [(1.0,), (1.0,)]
    append_quotes(2.0)
    assert collect_sorted(spark.sql("SELECT price FROM growing")) == [(2.0,), (2.0,)]


def test_moving_average_uses_25_row_window(spark):
    rows = compute_trends(
        spark, *((CLOCK + step * HOUR, float(step)) for step in range(1, 31))
    )
    selected_rows = [rows[row_number - 1] for row_number in (1, 2, 25, 26, 30)]
    assert [average for _, average, _ in selected_rows] == [1, 1.5, 13, 14, 18]
    assert [pct for _, _, pct in selected_rows] == pytest.approx(
        [0, 100 / 3, 1200 / 13, 600 / 7, 200 / 3]
    )


def test_gold_covers_169_hours_and_first_average_includes_older_rows(spark):
    window_start = datetime(2024, 1, 23, 23)
    rows = compute_trends(
        spark, (EPOCH, 30.0), (window_start - SECOND, 10.0), (window_start, 20.0)
    )
    assert rows == [(datetime(2024, 1, 24), 20.0, 0.0)]


def test_zero_average_gives_null_deviation_and_null_prices_count_towards_window_size(
    spark,
):
    points = [
        (CLOCK + step * HOUR, price)
        for step, price in enumerate([0.0, None, None, 4.0])
    ]
    rows = compute_trends(spark, *points, rules=gold.GoldRules(preceding_rows=1))
    assert [row[1:] for row in rows] == [
        (0.0, None),
        (0.0, None),
        (None, None),
        (4.0, 0.0),
    ]


@pytest.mark.parametrize(
    "derive, margin", [(gold.price_trends, 217), (gold.latest_trends, 50)]
)
def test_lookback_filter_is_pushed_down_and_older_rows_are_semi_joined(
    spark, sample_tables, capsys, derive, margin
):
    derive(open_tables(spark, sample_tables).bronze(), CLOCK).explain("formatted")
    plan = capsys.readouterr().out
    start = epoch_seconds(CLOCK - margin * HOUR)
    for predicate in ("GreaterThanOrEqual", "LessThan"):
        assert (
            f"{predicate}(timestamp_s,{start})" in plan
            and f"{predicate}(timestamp_utc," in plan
        )
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "Partial" in plan and "total_volume" not in plan


def test_lookback_extends_as_needed_only_for_sparse_assets(spark, capsys):
    hourly_rows = [live_row("hourly", CLOCK - age * HOUR, 1.0) for age in range(300)]
    gold.price_trends(bronze(spark, hourly_rows), CLOCK).explain()
    assert "Join" not in capsys.readouterr().out

    sparse_rows = [live_row("rare", EPOCH, 9.0), live_row("rare", CLOCK - 6 * DAY, 1.0)]
    tables = bronze(
        spark, hourly_rows + sparse_rows, [("rare", CLOCK - 365 * DAY, 2.0, None)]
    )
    for build_trends in (gold.price_trends, gold.latest_trends):
        averages_df = (
            build_trends(tables, CLOCK).select("coin_id", "moving_avg_24h").distinct()
        )
        assert collect_sorted(averages_df) == [("hourly", 1.0), ("rare", 4.0)]


def test_silver_failures_are_detected_without_full_deduplication(spark):
    live = [live_row("healed", CLOCK, 1.0), live_row("hidden", CLOCK, None)]
    live.append(live_row(None, CLOCK, 1.0))
    live.append(("beyond-any-calendar", 1.0, 1.0, 1.0, 2**62, CLOCK))
    history = [("healed", CLOCK, None, None), ("hidden", CLOCK, 1.0, 1.0)]
    history.append(("bare", CLOCK, None, 1.0))
    tables = bronze(spark, live, history * 2)
    columns = checks.REQUIRED_COLUMNS["silver"]
    for df in (
        checks.silver_failures(tables.quotes()),
        silver.deduplicate_quotes(tables.quotes()),
    ):
        failures = collect_sorted(checks.count_nulls(df, columns).drop("checked_rows"))
        assert failures == [("coin_id", 1), ("observed_at", 1), ("price", 2)]


def test_dashboard_page_for_selected_asset(spark):
    page = serving.DashboardPage.open(
        make_gold_df(spark, a=100.0, bB=600.0, c=300.0, d=None), "bB"
    )
    assert collect_sorted(page.summary()) == [
        ("bB", 4, "2024-01-31 12:00 AM WAT", 2, 1234.5, -0.001, 600.0, 400.0, 1)
    ]
    assert collect_sorted(
        page.dominance().select("category", "amount", "share_pct")
    ) == [
        ("Bb", 600.0, 60.0),
        ("Others Combined", 400.0, 40.0),
    ]
    assert collect_sorted(
        page.composition().select("cap_rank", "coin_id", "color_group")
    ) == [
        (1, "bB", "Bb"),
        (2, "c", "Other Assets"),
        (3, "a", "Other Assets"),
        (4, "d", "Other Assets"),
    ]
    assert collect_sorted(page.cards())[0][-3:] == ("$1,234.50", "-0.00% (24h)", "$600")
    assert collect_sorted(page.assets().filter("is_default")) == [("bB", 2, True)]
    assert page.trend().count() == 4


@pytest.mark.parametrize("wish", [None, "absent"])
def test_dashboard_page_falls_back_to_first_asset(spark, wish):
    page = serving.DashboardPage.open(make_gold_df(spark, b=None, a=None, c=1.0), wish)
    assert collect_sorted(page.summary().select("coin_id", "cap_rank")) == [("a", 2)]
    assert collect_sorted(page.cards().select("cap_label")) == [("N/A",)]


def test_dominance_avoids_precision_loss_with_very_large_market_cap(spark):
    latest_df = serving.get_latest_per_asset(
        make_gold_df(spark, giant=1e18, dwarf=0.25)
    )
    others_df = (
        serving.dominance(latest_df)
        .filter("NOT is_selected")
        .select("coin_id", "amount")
    )
    assert collect_sorted(others_df) == [("dwarf", 1e18), ("giant", 0.25)]
