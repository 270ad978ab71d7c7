"""Run the lake's jobs and queries. The exit status is 3 if a data quality check failed."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from pricelake import queries, schemas
from pricelake.functions.times import as_utc
from pricelake.ingest import requests
from pricelake.lake import Lake
from pricelake.layers.bronze import normalize_history_quotes, normalize_live_quotes
from pricelake.layers.serving import DashboardPage
from pricelake.plans import archive, cycle, ingestion, maintenance, refresh, repair
from pricelake.session import get_session
from pricelake.sources import files, hour_folders
from pricelake.sources.landing import LandingZone
from pricelake.sources.parquet import read_parquet, require_columns
from pricelake.streaming import alerts, gold, market, sessions
from pricelake.streaming import ingestion as streaming_ingestion

Options = argparse.Namespace

# Distinct from 1 and 2, so that a scheduler can tell bad data from a crash or a usage error.
EXIT_CHECK_FAILED = 3

STREAMS = (
    "snapshots",
    "ranges",
    "silver",
    "gold",
    "latest",
    "candles",
    "alerts",
    "sessions",
)

_OPTIONS = {
    "--lake": {"required": True, "help": "the lake's folder"},
    "--source": {"required": True, "help": "the file or folder to read"},
    "--responses": {
        "help": "a folder of landed JSON lines (default: the lake's landing zone)"
    },
    "--output": {
        "help": "a new folder for the result as Parquet (default: print its first rows)"
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the time of the run (default: now, UTC)",
    },
    "--asset": {"help": "the selected asset"},
    "--figure": {
        "choices": DashboardPage.FIGURES,
        "action": "append",
        "help": "default: all",
    },
    "--strict": {"action": "store_true", "help": "stop at a rejected response"},
    "--no-gate": {
        "action": "store_true",
        "help": "replace gold even if silver fails a check",
    },
    "--every": {
        "help": "keep running at an interval such as '1 hour' (default: until caught up)"
    },
    "--asset-buckets": {
        "type": int,
        "default": Lake.asset_buckets,
        "help": "folders of history",
    },
    "--partition-days": {
        "type": int,
        "default": Lake.partition_days,
        "help": "days per folder",
    },
    "table": {"help": "the table's name, which gets the prefix raw_"},
    "statement": {"help": "a Spark SQL query"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": queries.catalog(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}


def _track(options: Options) -> None:
    """Set the tracked assets from a text file with one ID per line."""
    lake = _open_lake(options)
    asset_ids_df = (
        lake.spark.read.text(options.source).where("value != ''").toDF("coin_id")
    )
    lake.tracked_assets.replace(asset_ids_df.distinct())


def _import_live(options: Options) -> None:
    """Import an existing Parquet table of live rows."""
    lake = _open_lake(options)
    required_columns = [name for name in schemas.LIVE.names if name != "total_volume"]
    require_columns(lake.spark, options.source, required_columns)
    ingestion.import_live(lake, read_parquet(lake.spark, options.source, schemas.LIVE))


def _import_live_files(options: Options) -> None:
    """Import live files from plain YYYY/MM/DD/HH directories, deriving timestamps from paths."""
    ingestion.import_live_files(_open_lake(options), options.source)


def _import_history(options: Options) -> None:
    """Import an existing Parquet table of history rows."""
    lake = _open_lake(options)
    require_columns(lake.spark, options.source, schemas.HISTORY.names)
    ingestion.import_history(
        lake, read_parquet(lake.spark, options.source, schemas.HISTORY)
    )


def _import_history_files(options: Options) -> None:
    """Import a directory of history files written by pandas."""
    ingestion.import_history_files(_open_lake(options), options.source)


def _catalog(options: Options) -> None:
    """Register new YYYY/MM/DD/HH partitions and any new columns in the session catalog."""
    print(hour_folders.update_catalog(get_session(), options.source, options.table))


def _plan_backfill(options: Options) -> None:
    """List the backfill requests that have no accepted response yet."""
    lake = _open_lake(options)
    plan_df = requests.plan_requests(lake.tracked(), _resolve_clock(options))
    responses_df = _resolve_landing(lake.landed_ranges, options).read()
    _write_or_show(requests.get_pending_requests(plan_df, responses_df), options.output)


def _ingest(options: Options) -> None:
    """Append landed snapshot responses to the live table."""
    lake = _open_lake(options)
    responses_df = _resolve_landing(lake.landed_snapshots, options).read()
    print(
        ingestion.ingest_snapshots(lake, responses_df, lake.tracked(), options.strict)
    )


def _backfill(options: Options) -> None:
    """Overwrite the history of the assets covered by landed backfill responses."""
    lake = _open_lake(options)
    responses_df = _resolve_landing(lake.landed_ranges, options).read()
    print(ingestion.backfill(lake, responses_df, lake.tracked(), options.strict))


def _repair_gaps(options: Options) -> None:
    """Fill gaps in stored time series from landed backfill responses and report on each gap."""
    lake = _open_lake(options)
    responses_df = _resolve_landing(lake.landed_ranges, options).read()
    _write_or_show(
        repair.repair_gaps(lake, responses_df, lake.tracked()), options.output
    )


def _refresh(options: Options) -> refresh.RefreshReport:
    """Validate silver, then rebuild gold from all bronze data and validate it."""
    lake = _open_lake(options)
    enforce_checks = not options.no_gate
    return refresh.refresh_gold(
        lake,
        _resolve_clock(options),
        enforce_checks,
        maintenance.compacted_bronze(lake),
    )


def _quarantine(options: Options) -> refresh.RefreshReport:
    """Rebuild gold from valid rows only and quarantine the invalid rows."""
    return refresh.refresh_from_sound_rows(_open_lake(options), _resolve_clock(options))


def _cycle(options: Options) -> refresh.RefreshReport:
    """Ingest newly landed snapshots, then refresh gold. Intended for scheduled runs."""
    return cycle.run_cycle(
        _open_lake(options), _resolve_clock(options), not options.no_gate, publish=False
    )


def _build(options: Options) -> refresh.RefreshReport:
    """Build the lake from all responses in its landing zone."""
    return cycle.build_lake(
        _open_lake(options), _resolve_clock(options), not options.no_gate
    )


def _compact(options: Options) -> None:
    """Deduplicate new live rows into quote-date partitions and compact streaming output tables."""
    lake = _open_lake(options)
    maintenance.compact_live(lake)
    streaming_tables = (
        market.candles_table(lake),
        market.candle_quotes_table(lake),
        alerts.alerts_table(lake),
    )
    for table in (
        lake.history,
        lake.silver,
        *streaming_tables,
        *alerts.state_tables(lake),
    ):
        table.compact()


def _archive(options: Options) -> None:
    """Archive the bronze rows that gold no longer needs and report the result per asset."""
    _write_or_show(
        archive.archive_cold_rows(_open_lake(options), _resolve_clock(options)),
        options.output,
    )


def _list_superseded(options: Options) -> None:
    """List directories of old table versions, which can be expired once they have no readers."""
    for path in maintenance.superseded_folders(_open_lake(options)):
        print(path)


def _stream(options: Options) -> None:
    """Run one of the lake's streaming queries."""
    lake = _open_lake(options)
    trigger_interval = options.every
    enforce_checks = not options.no_gate
    live_df = lake.live.stream()
    match options.stream:
        case "snapshots":
            responses_df = _resolve_landing(lake.landed_snapshots, options).stream()
            query = streaming_ingestion.ingest_snapshots(
                lake, responses_df, lake.tracked, trigger_interval
            )
        case "ranges":
            responses_df = _resolve_landing(lake.landed_ranges, options).stream()
            query = streaming_ingestion.backfill(
                lake, responses_df, lake.tracked, trigger_interval
            )
        case "silver":
            maintenance.upsert_silver(
                lake, normalize_history_quotes(lake.history.read())
            )
            query = streaming_ingestion.maintain_silver(
                lake, normalize_live_quotes(live_df), trigger_interval
            )
        case "gold":
            clock = partial(_resolve_clock, options)
            query = gold.maintain_gold(
                lake, live_df, lake.bronze, clock, enforce_checks, trigger_interval
            )
        case "latest":
            query = market.maintain_latest_quotes(lake, live_df, trigger_interval)
        case "candles":
            query = market.maintain_candles(lake, live_df, every=trigger_interval)
        case "alerts":
            query = alerts.maintain_alerts(lake, live_df, every=trigger_interval)
        case _:
            query = sessions.maintain_sessions(lake, live_df, every=trigger_interval)
    query.awaitTermination()


def _dashboard(options: Options) -> None:
    """Write or print the data for the dashboard figures from the stored gold table."""
    lake = _open_lake(options)
    page = DashboardPage.open(lake.gold.read(), options.asset, lake.rules)
    for name in options.figure or page.FIGURES:
        _write_or_show(
            getattr(page, name)(), options.output and f"{options.output}/{name}"
        )


def _sql(options: Options) -> None:
    """Run SQL on views of the lake, such as bronze_live, silver_prices and gold_price_trends."""
    lake = _open_lake(options)
    lake.register_views()
    _write_or_show(lake.spark.sql(options.statement), options.output)


def _query(options: Options) -> None:
    """Run a named query on a lake or on a directory of tables."""
    query = queries.catalog()[options.query]
    option_values = {
        "clock": _resolve_clock(options),
        "asset": options.asset,
        "strict": options.strict,
    }
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        name: value
        for name, value in option_values.items()
        if value and name in query_params
    }
    _write_or_show(query(get_session(), options.source, **query_kwargs), options.output)


def _list_queries(_: Options) -> None:
    """List the named queries."""
    for name, query in queries.catalog().items():
        print(f"{name:30}{inspect.getdoc(query)}")


_LAKE_OPTIONS = ("--lake", "--asset-buckets", "--partition-days")
_COMMANDS = {
    "track": (_track, *_LAKE_OPTIONS, "--source"),
    "import-live": (_import_live, *_LAKE_OPTIONS, "--source"),
    "import-live-files": (_import_live_files, *_LAKE_OPTIONS, "--source"),
    "import-history": (_import_history, *_LAKE_OPTIONS, "--source"),
    "import-history-files": (_import_history_files, *_LAKE_OPTIONS, "--source"),
    "catalog": (_catalog, "table", "--source"),
    "plan-backfill": (
        _plan_backfill,
        *_LAKE_OPTIONS,
        "--responses",
        "--clock",
        "--output",
    ),
    "ingest": (_ingest, *_LAKE_OPTIONS, "--responses", "--strict"),
    "backfill": (_backfill, *_LAKE_OPTIONS, "--responses", "--strict"),
    "repair-gaps": (_repair_gaps, *_LAKE_OPTIONS, "--responses", "--output"),
    "refresh": (_refresh, *_LAKE_OPTIONS, "--clock", "--no-gate"),
    "quarantine": (_quarantine, *_LAKE_OPTIONS, "--clock"),
    "cycle": (_cycle, *_LAKE_OPTIONS, "--clock", "--no-gate"),
    "build": (_build, *_LAKE_OPTIONS, "--clock", "--no-gate"),
    "compact": (_compact, *_LAKE_OPTIONS),
    "archive": (_archive, *_LAKE_OPTIONS, "--clock", "--output"),
    "superseded": (_list_superseded, *_LAKE_OPTIONS),
    "stream": (
        _stream,
        "stream",
        *_LAKE_OPTIONS,
        "--responses",
        "--clock",
        "--no-gate",
        "--every",
    ),
    "dashboard": (_dashboard, *_LAKE_OPTIONS, "--asset", "--figure", "--output"),
    "sql": (_sql, "statement", *_LAKE_OPTIONS, "--output"),
    "query": (
        _query,
        "query",
        "--source",
        "--clock",
        "--asset",
        "--strict",
        "--output",
    ),
    "queries": (_list_queries,),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    report = options.run(options)
    if report is None:
        return 0
    for check in report.checks:
        print(f"{check.layer}.{check.column_name}: {check.outcome}")
    print(f"gold has {report.gold_rows} rows")
    return 0 if report.passed else EXIT_CHECK_FAILED


def _open_lake(options: Options) -> Lake:
    partition_options = {
        "asset_buckets": options.asset_buckets,
        "partition_days": options.partition_days,
    }
    return Lake(get_session(), options.lake, **partition_options)


def _resolve_clock(options: Options) -> datetime:
    return as_utc(options.clock or datetime.now(timezone.utc))


def _resolve_landing(default: LandingZone, options: Options) -> LandingZone:
    if not options.responses:
        return default
    if not files.exists(default.spark, options.responses):
        raise FileNotFoundError(options.responses)
    return replace(default, path=options.responses)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
