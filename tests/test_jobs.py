"""Tests for batch job output, input validation and idempotent reruns after a crash.

All responses, including the malformed ones, are synthetic.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricelake import schemas
from pricelake.functions.times import DAY, EPOCH, HOUR, SECOND, timestamp_literal
from pricelake.layers import gold, silver
from pricelake.plans import cycle, ingestion, refresh, repair
from pricelake.queries import catalog
from pricelake.queries.inputs import CLOCK, open_tables
from tests.crashes import stopped_after
from tests.made_up import (
    bronze,
    make_df,
    live_row,
    range_body,
    snapshot_body,
    collect_sorted,
)

SNAPSHOTS = [
    (
        1,
        CLOCK + 3 * HOUR,
        200,
        snapshot_body(CLOCK + 3 * HOUR - SECOND, a=4.0, b=5.0, other=6.0),
    ),
    (2, CLOCK + 4 * HOUR, 503, "<html>down</html>"),
]
RANGES = [
    (1, "a", 0, 200, range_body((CLOCK - 30 * DAY, 1.0), (CLOCK, 1.0))),
    (2, "b", 0, 429, None),
    (3, "b", 1, 200, range_body()),
    (4, "other", 0, 200, range_body((CLOCK, 9.0))),
]


@pytest.fixture
def tracked(spark):
    return make_df(spark, schemas.TRACKED_ASSETS, [("a",), ("b",)])


def stored_files(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_ingestion_appends_each_response_once_and_preserves_existing_files(
    spark, lake, tracked
):
    responses_df = make_df(spark, schemas.SNAPSHOT_RESPONSES, SNAPSHOTS * 2)
    assert ingestion.ingest_snapshots(lake, responses_df, tracked) == {
        "accepted": 1,
        "http_error": 1,
    }
    files_before = stored_files(lake.live)
    assert all(
        "year=2024/month=01/day=31/hour=03" in str(path) for path in files_before
    )

    retry_df = make_df(spark, schemas.SNAPSHOT_RESPONSES, [(3, *SNAPSHOTS[0][1:])])
    ingestion.ingest_snapshots(lake, responses_df.union(retry_df), tracked)
    assert files_before.items() < stored_files(lake.live).items()
    stored_rows = collect_sorted(lake.live.read().select("payload_id", "coin_id"))
    assert stored_rows == [(1, "a"), (1, "b"), (3, "a"), (3, "b")]
    assert collect_sorted(lake.rejected_snapshots.read()) == [
        (*SNAPSHOTS[1], "http_error")
    ]


def test_out_of_range_timestamp_rejects_response_only_for_tracked_asset(
    spark, lake, tracked
):
    bodies = [
        f'{{"a": {{"usd": 1}}, "{asset}": {{"last_updated_at": 1e30}}}}'
        for asset in "bc"
    ]
    responses = [
        (payload_id, CLOCK, 200, body) for payload_id, body in enumerate(bodies)
    ]
    ingestion.ingest_snapshots(
        lake, make_df(spark, schemas.SNAPSHOT_RESPONSES, responses), tracked
    )
    assert collect_sorted(lake.live.read().select("payload_id", "coin_id")) == [
        (1, "a")
    ]
    assert collect_sorted(lake.rejected_snapshots.read()) == [
        (*responses[0], "bad_quote")
    ]


def test_silver_view_reflects_writes_to_initially_missing_bronze_tables(spark, lake):
    def query_view():
        return collect_sorted(spark.sql(f"SELECT coin_id, price FROM {silver.VIEW}"))

    refresh.refresh_gold(lake, CLOCK)
    assert query_view() == [] and spark.table(silver.VIEW).schema == schemas.SILVER
    for price in (2.0, 1.0):
        batch = bronze(
            spark, [live_row("a", CLOCK, 4 - price)], [("b", CLOCK, price, None)]
        )
        ingestion.import_live(lake, batch.live)
        ingestion.import_history(lake, batch.history)
        assert query_view() == [("a", 4 - price), ("b", price)]
    lake.history.append(
        make_df(spark, schemas.STORED_HISTORY, [("b", CLOCK, 0.5, None, 0, 1, None)])
    )
    assert query_view() == [("a", 3.0), ("b", 0.5)]


def test_dashboard_reads_only_last_valid_gold(spark, lake):
    for hours, price in enumerate([1.0, None]):
        quote = live_row("a", CLOCK + hours * HOUR, price)
        ingestion.import_live(lake, make_df(spark, schemas.LIVE, [quote]))
        assert refresh.refresh_gold(lake, CLOCK).passed == (price is not None)
    for path in stored_files(lake.live):
        path.write_text("made unreadable for this test")

    price_queries = """dashboard_page gold_newest_first selected_asset_history asset_kpis current_quote
        trend_chart_points latest_per_asset"""
    other_queries = """data_freshness asset_selector asset_trend_series dominance_split default_asset
        market_composition selected_vs_others"""
    for name in price_queries.split():
        assert [row.price for row in catalog()[name](spark, lake.root).collect()] == [
            1.0
        ]
    assert all(
        catalog()[name](spark, lake.root).collect() for name in other_queries.split()
    )
    assert catalog()["top_movers"](spark, lake.root).collect() == []


def test_gap_repair_is_insert_only_and_idempotent(spark, lake, tracked):
    days = [CLOCK + step * DAY for step in range(6)]
    existing_rows = [("a", days[0], 1.0, None)] * 2 + [
        ("a", days[2], None, None),
        ("a", days[4], 1.0, None),
    ]
    ingestion.import_history(lake, make_df(spark, schemas.HISTORY, existing_rows))
    body = range_body(*((day, 2.0) for day in days))
    responses_df = make_df(spark, schemas.RANGE_RESPONSES, [(1, "a", 0, 200, body)])
    for expected in (
        (days[0], days[4], 2, 48.0, "narrowed"),
        (days[1], days[3], 0, 48.0, "open"),
    ):
        assert collect_sorted(repair.repair_gaps(lake, responses_df, tracked)) == [
            ("a", *expected)
        ]
        assert [row[2] for row in collect_sorted(lake.history.read())] == [
            1.0,
            1.0,
            2.0,
            None,
            2.0,
            1.0,
        ]


def test_strict_ingestion_appends_nothing_when_a_response_is_rejected(
    spark, lake, tracked
):
    responses_df = make_df(spark, schemas.SNAPSHOT_RESPONSES, SNAPSHOTS)
    with pytest.raises(ingestion.RejectedResponsesError):
        ingestion.ingest_snapshots(lake, responses_df, tracked, strict=True)
    assert lake.live.read().isEmpty()


def test_backfill_overwrites_only_assets_with_fetched_prices(spark, lake, tracked):
    existing_rows = [
        (asset, CLOCK - DAY, None, 7.0) for asset in ("a", "A", "b", "b", "other")
    ]
    ingestion.import_history(lake, make_df(spark, schemas.HISTORY, existing_rows))
    for _ in range(2):
        ingestion.backfill(
            lake, make_df(spark, schemas.RANGE_RESPONSES, RANGES), tracked
        )
        backfilled_rows = [("a", CLOCK - 30 * DAY, 1.0, None), ("a", CLOCK, 1.0, None)]
        history_df = lake.history.read().select(schemas.HISTORY.names)
        assert collect_sorted(history_df) == [
            existing_rows[1],
            *backfilled_rows,
            *existing_rows[2:],
        ]
        assert collect_sorted(lake.rejected_ranges.read()) == [
            (*RANGES[1], "http_error")
        ]


def test_history_files_are_clustered_by_asset_and_sorted_by_time(
    spark, lake, odd_tables, as_if_large
):
    ingestion.import_history(lake, open_tables(spark, odd_tables).history())
    partition_by_asset = {}
    for path in stored_files(lake.history):
        keys = [
            (row["coin_id"], row["timestamp_utc"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert keys == sorted(keys)
        assert all(
            partition_by_asset.setdefault(asset, path.parent) == path.parent
            for asset, _ in keys
        )


def test_quality_gate_blocks_invalid_gold_unless_disabled(spark, lake):
    valid_bronze = bronze(spark, [live_row("a", CLOCK, 1.0)])
    invalid_bronze = bronze(
        spark, [live_row("a", CLOCK, 2.0)], [("b", CLOCK, None, None)]
    )
    assert refresh.refresh_gold(lake, CLOCK, bronze=valid_bronze).passed

    blocked_report = refresh.refresh_gold(lake, CLOCK, bronze=invalid_bronze)
    outcomes = [check.outcome for check in blocked_report.checks]
    assert outcomes == ["pass", "fail", "pass", "skipped", "skipped"]
    assert not blocked_report.passed and collect_sorted(
        lake.gold.read().select("price")
    ) == [(1.0,)]

    forced_report = refresh.refresh_gold(lake, CLOCK, gate=False, bronze=invalid_bronze)
    assert [check.failures for check in forced_report.checks] == [0, 1, 0, 0, 1]
    runs_df = refresh.read_check_log(lake).select("run_no", "gold_rows").distinct()
    assert collect_sorted(runs_df) == [(1, 1), (2, 1), (3, 2)]


def test_quarantine_contains_all_rejected_rows(spark, lake):
    live = [
        live_row("a", EPOCH, 0.0),
        live_row("a", CLOCK, 0.0),
        live_row("a", CLOCK, 0.0),
    ]
    tables = bronze(spark, live, [("a", CLOCK, 3.0, None), ("b", CLOCK, None, None)])
    assert refresh.refresh_from_sound_rows(lake, CLOCK, tables).passed
    assert collect_sorted(lake.gold.read().select("price")) == [(3.0,)]
    assert collect_sorted(
        lake.rejected_quotes.read().select("data_source", "reason")
    ) == [
        ("historical", "no_price"),
        ("live", "no_price"),
        ("live", "no_price"),
        ("live", "no_time"),
    ]


def test_partial_restatement_matches_full_rebuild(spark, lake):
    live = [live_row(asset, CLOCK, 4.0) for asset in "ab"]
    old_bronze = bronze(
        spark, live, [(asset, CLOCK - DAY, 2.0, None) for asset in "ab"]
    )
    new_bronze = bronze(
        spark, live, [("a", CLOCK - 2 * DAY, 8.0, None), ("b", CLOCK - DAY, 2.0, None)]
    )
    lake.gold.replace(gold.price_trends(old_bronze, CLOCK))
    assets_df = make_df(spark, schemas.TRACKED_ASSETS, [("a",)])
    for expected_presence in (["both", "new_only", "old_only"], ["both", "both"]):
        diff_df = refresh.restate_assets(lake, CLOCK, assets_df, new_bronze)
        assert [
            row[0] for row in collect_sorted(diff_df.select("presence"))
        ] == expected_presence
        assert collect_sorted(lake.gold.read()) == collect_sorted(
            gold.price_trends(new_bronze, CLOCK)
        )


def test_incremental_refresh_matches_full_refresh_after_each_batch(
    spark, lake, odd_tables
):
    tables = open_tables(spark, odd_tables)
    ingestion.import_history(lake, tables.history())
    for step in range(3):
        batch_df = tables.live().filter(f"pmod(hash(price, fetched_at), 3) = {step}")
        clock = CLOCK + step * DAY
        fetched_at = timestamp_literal(CLOCK + step // 2 * HOUR)
        ingestion.import_live(lake, batch_df.withColumn("fetched_at", fetched_at))
        report = cycle.refresh_incrementally(lake, clock, gate=False)
        rows = collect_sorted(lake.gold.read())
        assert report == refresh.refresh_gold(lake, clock, gate=False)
        assert rows == collect_sorted(lake.gold.read()) and not report.passed


def test_incremental_refresh_does_not_list_or_read_history_or_old_partitions(
    spark, lake, monkeypatch
):
    initial_bronze = bronze(
        spark, [live_row("a", CLOCK, 4.0)], [("a", CLOCK - 90 * DAY, None, None)]
    )
    ingestion.import_live(lake, initial_bronze.live)
    ingestion.import_history(lake, initial_bronze.history)
    assert not cycle.refresh_incrementally(lake, CLOCK).passed

    for path in [*stored_files(lake.history), *stored_files(lake.live)]:
        path.write_text("made unreadable for this test")
    monkeypatch.delattr(type(lake.live), "read")
    correction = live_row("a", CLOCK - 90 * DAY, 2.0, fetched_at=CLOCK + HOUR)
    ingestion.import_live(lake, make_df(spark, schemas.LIVE, [correction]))
    assert cycle.refresh_incrementally(lake, CLOCK + HOUR).passed
    assert collect_sorted(lake.gold.read().select("moving_avg_24h")) == [(3.0,)]


@pytest.mark.parametrize("writes", [2, 3, 4, 5, 6, 7])
def test_interrupted_build_can_be_rerun(spark, lake, tracked, writes):
    lake.tracked_assets.replace(tracked)
    lake.landed_ranges.add(make_df(spark, schemas.RANGE_RESPONSES, RANGES))
    lake.landed_snapshots.add(make_df(spark, schemas.SNAPSHOT_RESPONSES, SNAPSHOTS))
    with stopped_after(writes):
        cycle.build_lake(lake, CLOCK)
    assert cycle.build_lake(lake, CLOCK).passed
    assert (lake.live.read().count(), lake.rejected_snapshots.read().count()) == (2, 1)
    summary_df = cycle.summarize_lake(lake).select(
        "coin_id", "moving_avg_24h", "gold_rows", "history_rows"
    )
    assert collect_sorted(summary_df) == [("a", 2.0, 2, 2), ("b", 5.0, 1, 0)]


def test_cycle_raises_without_tracked_assets(lake):
    with pytest.raises(ValueError, match="tracked assets"):
        cycle.run_cycle(lake, CLOCK)
