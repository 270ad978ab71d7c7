"""Each stream receives edge-case rows in several batches, is interrupted mid-batch, and restarts.

Regardless of arrival order, the final output must match the reference SQL over the full input.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricelake import schemas
from pricelake.functions.times import DAY, HOUR
from pricelake.layers.bronze import Bronze
from pricelake.plans import cycle, refresh
from pricelake.plans import ingestion as batch_ingestion
from pricelake.plans.refresh import read_check_log
from pricelake.queries import streaming as expected
from pricelake.queries.inputs import CLOCK, SCHEMAS, open_tables
from pricelake.sources.parquet import BATCH_BYTES_SETTING
from pricelake.streaming import alerts, gold, ingestion, market, sessions
from tests import made_up
from tests.compare import assert_matches_sql
from tests.crashes import stopped_after
from tests.made_up import make_df, live_row, collect_sorted

NUM_BATCHES = 3


def get_batch_rows(table_name: str, batch_id: int) -> list[tuple]:
    """Return a table's rows for one batch. Only live rows arrive roughly in time order."""
    rows = made_up.make_edge_case_rows()[table_name]
    rng = random.Random(0)
    if table_name != "bronze_live":
        return rows[batch_id::NUM_BATCHES]
    sorted_rows = sorted(rows, key=lambda row: row[4])
    on_time_batches = (index * NUM_BATCHES // len(rows) for index in range(len(rows)))
    arrival_batches = (
        rng.choice([batch] * 60 + [NUM_BATCHES - 1]) for batch in on_time_batches
    )
    return [
        row for row, batch in zip(sorted_rows, arrival_batches) if batch == batch_id
    ]


def run_in_batches(write_batch, start_query, stop_after_writes=1):
    for batch_id in range(NUM_BATCHES):
        write_batch(batch_id)
        if batch_id == 1:
            with stopped_after(stop_after_writes):
                start_query().awaitTermination()
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def arriving(spark, tmp_path):
    for table_name in SCHEMAS:
        (tmp_path / f"{table_name}.parquet").mkdir()
    return open_tables(spark, str(tmp_path))


def write_table_file(tables, table_name, file_stem, rows):
    path = Path(tables.path(table_name), f"{file_stem}.parquet")
    pq.write_table(made_up.make_arrow_table(SCHEMAS[table_name], rows), path)


def make_batch_writer(tables, *table_names):
    return lambda batch_id: [
        write_table_file(tables, name, batch_id, get_batch_rows(name, batch_id))
        for name in table_names
    ]


def test_backfill_replaces_stored_points_with_better_range_response(
    spark, lake, odd_tables
):
    landing_table = lake.landed_ranges
    tracked = open_tables(spark, odd_tables).tracked
    run_in_batches(
        lambda batch_id: landing_table.add(
            make_df(
                spark, landing_table.schema, get_batch_rows("range_payloads", batch_id)
            )
        ),
        lambda: ingestion.backfill(lake, landing_table.stream(), tracked),
        stop_after_writes=2,
    )
    history_df = lake.history.read().select(schemas.HISTORY.names)
    assert_matches_sql(history_df, expected.STREAM_BACKFILL_HISTORY_SQL, odd_tables)


def test_silver_merges_live_and_history_streams(lake, arriving, odd_tables):
    quotes_stream = Bronze(
        arriving.stream("bronze_live"), arriving.stream("bronze_history")
    ).quotes()
    write_batch = make_batch_writer(arriving, "bronze_live", "bronze_history")
    run_in_batches(write_batch, lambda: ingestion.maintain_silver(lake, quotes_stream))
    assert_matches_sql(
        lake.silver.read(), expected.STREAM_LATE_AND_REPLAYED_SQL, odd_tables
    )


def test_gold_is_refreshed_and_checked_after_each_batch(lake, arriving, odd_tables):
    write_table_file(
        arriving,
        "bronze_history",
        "all",
        made_up.make_edge_case_rows()["bronze_history"],
    )
    live_stream = arriving.stream("bronze_live")
    run_in_batches(
        make_batch_writer(arriving, "bronze_live"),
        lambda: gold.maintain_gold(
            lake, live_stream, arriving.bronze, lambda: CLOCK, gate=False
        ),
    )
    assert_matches_sql(lake.gold.read(), expected.STREAM_REFRESH_GOLD_SQL, odd_tables)
    assert read_check_log(lake).count() == 5 * NUM_BATCHES


def test_gold_stream_respects_quality_gate_backfill_and_clock_changes(spark, lake):
    def ingest_and_get_averages(observed_at, price, now):
        batch_ingestion.import_live(
            lake, make_df(spark, schemas.LIVE, [live_row("a", observed_at, price)])
        )
        gold.maintain_gold(
            lake, lake.live.stream(), lake.bronze, lambda: now
        ).awaitTermination()
        return [
            row[1]
            for row in collect_sorted(
                lake.gold.read().select("observed_at", "moving_avg_24h")
            )
        ]

    def backfill(price):
        history_df = make_df(
            spark, schemas.HISTORY, [("a", CLOCK - 90 * DAY, price, None)]
        )
        batch_ingestion.import_history(lake, history_df)

    backfill(None)
    assert ingest_and_get_averages(CLOCK, 2.0, CLOCK) == []
    backfill(4.0)
    assert ingest_and_get_averages(CLOCK + HOUR, 6.0, CLOCK) == [3.0, 4.0]
    assert ingest_and_get_averages(CLOCK + 9 * DAY, 8.0, CLOCK + 9 * DAY) == [5.0]
    assert ingest_and_get_averages(CLOCK + 10 * DAY, 10.0, CLOCK) == [
        3.0,
        4.0,
        5.0,
        6.0,
    ]


def test_new_gold_stream_preserves_rows_from_last_incremental_refresh(spark, lake):
    for asset in "ab":
        batch_ingestion.import_live(
            lake, make_df(spark, schemas.LIVE, [live_row(asset, CLOCK, 1.0)])
        )
    cycle.refresh_incrementally(lake, CLOCK)
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    file_per_batch_stream = lake.live.stream()
    spark.conf.unset(BATCH_BYTES_SETTING)
    gold.maintain_gold(
        lake, file_per_batch_stream, lake.bronze, lambda: CLOCK
    ).awaitTermination()
    runs_df = read_check_log(lake).select("run_no", "gold_rows").distinct()
    assert collect_sorted(runs_df) == [(1, 2), (2, 2), (3, 2)]


@pytest.mark.parametrize(
    "rebuild", [refresh.refresh_gold, refresh.refresh_from_sound_rows]
)
def test_null_in_later_file_blocks_new_stream_from_overwriting_rebuilt_gold(
    spark, lake, rebuild
):
    def ingest_quote(asset, price):
        quote = live_row(asset, CLOCK, price)
        batch_ingestion.import_live(lake, make_df(spark, schemas.LIVE, [quote]))

    ingest_quote("a", 1.0)
    ingest_quote("b", 1.0)
    rebuild(lake, CLOCK)
    ingest_quote("c", None)
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    file_per_batch_stream = lake.live.stream()
    spark.conf.unset(BATCH_BYTES_SETTING)
    gold.maintain_gold(
        lake, file_per_batch_stream, lake.bronze, lambda: CLOCK
    ).awaitTermination()
    runs_df = read_check_log(lake).select("run_no", "gold_rows").distinct()
    assert collect_sorted(runs_df) == [(run_no, 2) for run_no in (1, 2, 3, 4)]
    assert lake.gold.current().number == 1


def test_latest_quotes(lake, arriving, odd_tables):
    live_stream = arriving.stream("bronze_live")
    write_batch = make_batch_writer(arriving, "bronze_live")
    run_in_batches(
        write_batch, lambda: market.maintain_latest_quotes(lake, live_stream)
    )
    composition_df = market.current_composition(lake)
    assert_matches_sql(
        composition_df, expected.STREAM_MARKET_COMPOSITION_SQL, odd_tables
    )


def test_candles(lake, arriving, odd_tables):
    live_stream = arriving.stream("bronze_live")
    run_in_batches(
        make_batch_writer(arriving, "bronze_live"),
        lambda: market.maintain_candles(lake, live_stream),
    )
    assert_matches_sql(
        market.candles_table(lake).read(), expected.STREAM_PRICE_CANDLES_SQL, odd_tables
    )


def test_revised_price_raises_candle_low(lake, arriving):
    for low in (1.0, 3.0):
        rows = [live_row("a", CLOCK, low), live_row("a", CLOCK + HOUR, 5.0)]
        write_table_file(arriving, "bronze_live", low, rows)
        market.maintain_candles(lake, arriving.stream("bronze_live")).awaitTermination()
        assert collect_sorted(market.candles_table(lake).read()) == [
            ("a", CLOCK, low, 5.0, low, 5.0, 2)
        ]


@pytest.mark.parametrize("writes", [1, 3])
def test_alerts(lake, arriving, odd_tables, writes):
    live_stream = arriving.stream("bronze_live")
    write_batch = make_batch_writer(arriving, "bronze_live")
    run_in_batches(
        write_batch, lambda: alerts.maintain_alerts(lake, live_stream), writes
    )
    assert_matches_sql(
        alerts.alerts_table(lake).read(),
        expected.STREAM_DEVIATION_ALERTS_SQL,
        odd_tables,
    )


def test_very_late_quote_retracts_alert(lake, arriving):
    def ingest_and_get_alerts(file_stem, *quotes):
        rows = [live_row("a", CLOCK + hour * HOUR, price) for hour, price in quotes]
        write_table_file(arriving, "bronze_live", file_stem, rows)
        alerts.maintain_alerts(lake, arriving.stream("bronze_live")).awaitTermination()
        return collect_sorted(
            alerts.alerts_table(lake).read().select("observed_at", "side")
        )

    constant_quotes = [(hour, 12.0) for hour in range(1, 100)]
    assert ingest_and_get_alerts("first", (0, 10.0), *constant_quotes) == [
        (CLOCK + HOUR, "above")
    ]
    assert ingest_and_get_alerts("revised", (0, 12.0)) == []


def test_sessions_are_idempotent_on_batch_replay(lake, arriving, odd_tables):
    live_stream = arriving.stream("bronze_live")
    write_batch = make_batch_writer(arriving, "bronze_live")
    run_in_batches(write_batch, lambda: sessions.maintain_sessions(lake, live_stream))
    sessions_df = sessions.sessions_table(lake).read()
    assert_matches_sql(sessions_df, expected.STREAM_FEED_SESSIONS_SQL, odd_tables)


def test_late_row_merges_old_sessions_not_rewritten_by_newer_batches(lake, arriving):
    table = sessions.sessions_table(lake)
    old_start = CLOCK - 60 * DAY

    def ingest_and_list_files(file_stem, *fetch_times):
        rows = [
            live_row("a", CLOCK, 1.0, fetched_at=fetched_at)
            for fetched_at in fetch_times
        ]
        write_table_file(arriving, "bronze_live", file_stem, rows)
        sessions.maintain_sessions(
            lake, arriving.stream("bronze_live")
        ).awaitTermination()
        return set(table.read().inputFiles())

    assert ingest_and_list_files(
        "first", old_start, old_start + 3 * HOUR
    ) < ingest_and_list_files("newer", CLOCK)
    assert table.read().count() == 3
    ingest_and_list_files("late", old_start + 1.5 * HOUR)
    assert collect_sorted(table.read()) == [
        ("a", old_start, old_start + 3 * HOUR, 3),
        ("a", CLOCK, CLOCK, 1),
    ]
