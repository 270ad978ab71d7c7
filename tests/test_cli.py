"""End-to-end CLI tests covering the lake lifecycle. All responses are synthetic."""

import json
from pathlib import Path

import pytest

from pricelake import cli, schemas
from pricelake.functions.times import DAY
from pricelake.queries.inputs import CLOCK
from pricelake.streaming import alerts, market, sessions
from tests.made_up import (
    live_row,
    range_body,
    snapshot_body,
    collect_sorted,
    write_tables,
)

CLOCK_ARGS = ("--clock", CLOCK.isoformat())


def write_landing_file(landing_dir, schema, *row):
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    line = json.dumps(dict(zip(schema.names, row)), default=lambda ts: ts.isoformat())
    Path(landing_dir, f"{row[0]}.json").write_text(line)


@pytest.fixture
def run(lake, tmp_path):
    def run_command(*args):
        return cli.main([*map(str, args), "--lake", lake.root])

    (tmp_path / "assets.txt").write_text("a\nb\n\na\n")
    assert run_command("track", "--source", tmp_path / "assets.txt") == 0
    body = range_body((CLOCK - DAY, 2.0))
    write_landing_file(
        lake.landed_ranges.path, schemas.RANGE_RESPONSES, 1, "a", 0, 200, body
    )
    body = snapshot_body(CLOCK, a=4.0, b=1.0)
    write_landing_file(
        lake.landed_snapshots.path, schemas.SNAPSHOT_RESPONSES, 1, CLOCK, 200, body
    )
    return run_command


def test_all_streams_run_on_lake(lake, run):
    assert run("stream", "sessions") == 0
    for name in cli.STREAMS:
        assert run("stream", name, *CLOCK_ARGS) == 0
    assert run("compact") == 0
    assert (lake.silver.read().count(), lake.gold.read().count()) == (3, 3)
    for table in (
        market.latest_quotes(lake),
        market.candles_table(lake),
        sessions.sessions_table(lake),
    ):
        assert collect_sorted(table.read().select("coin_id")) == [("a",), ("b",)]
    assert alerts.alerts_table(lake).exists()


def test_existing_tables_can_be_imported_compacted_and_served(
    spark, lake, run, tmp_path
):
    source_dir = write_tables(
        tmp_path / "old",
        bronze_live=[live_row("c", CLOCK, 3.0)] * 2,
        bronze_history=[("c", CLOCK - DAY, 1.0, None)],
    )
    with pytest.raises(
        ValueError, match="lacks the columns price, timestamp_s, fetched_at"
    ):
        run("import-live", "--source", f"{source_dir}/bronze_history.parquet")
    assert run("import-live", "--source", f"{source_dir}/bronze_live.parquet") == 0
    assert (
        run("import-history", "--source", f"{source_dir}/bronze_history.parquet") == 0
    )
    assert (run("compact"), run("ingest", "--strict"), run("refresh", *CLOCK_ARGS)) == (
        0,
        0,
        0,
    )
    gold_df = lake.gold.read().select("coin_id", "moving_avg_24h")
    assert collect_sorted(gold_df) == [("a", 4.0), ("b", 1.0), ("c", 1.0), ("c", 2.0)]


def test_ingest_raises_on_missing_landing_directory(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("ingest", "--responses", tmp_path / "nowhere")
