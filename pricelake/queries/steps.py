"""Intermediate pipeline steps, exposed for debugging missing or incorrect rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.functions.times import DAY
from pricelake.ingest import ranges, responses, snapshots
from pricelake.layers import gold, serving
from pricelake.layers.bronze import (
    normalize_history_quotes,
    normalize_live_quotes,
    filter_by_assets,
)
from pricelake.plans import ingestion
from pricelake.queries import shared_sql as sql
from pricelake.queries.inputs import (
    CLOCK,
    LEADER,
    NEXT_CLOCK,
    open_tables,
    scratch_lake,
)
from pricelake.queries.serving import DOMINANCE_SPLIT_SQL


def scan_snapshot_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw snapshot responses that ingestion consumes from the landing zone."""
    return open_tables(spark, folder).land_snapshots(scratch_lake(spark)).read()


SCAN_SNAPSHOT_PAYLOADS_SQL = (
    "SELECT payload_id, fetched_at, status, body FROM snapshot_payloads"
)


def scan_range_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw range responses that the backfill consumes from the landing zone."""
    return open_tables(spark, folder).land_ranges(scratch_lake(spark)).read()


SCAN_RANGE_PAYLOADS_SQL = (
    "SELECT payload_id, coin_id, chunk_idx, status, body FROM range_payloads"
)


def flatten_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Give the typed quotes of all accepted snapshots, those of untracked assets too."""
    return snapshots.flatten(snapshots.judge(open_tables(spark, folder).snapshots()))


FLATTEN_SNAPSHOT_SQL = sql.SNAPSHOT_QUOTES


def filter_failed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each backfill response passes validation."""
    return ranges.judge(open_tables(spark, folder).ranges()).selectExpr(
        "payload_id",
        "coin_id",
        "chunk_idx",
        "status",
        f"{responses.IS_ACCEPTED} AS is_usable",
    )


FILTER_FAILED_PAYLOADS_SQL = f"""
WITH {sql.VALIDATED_RANGES}
SELECT * EXCLUDE (doc), payload_id IN (SELECT payload_id FROM usable) AS is_usable FROM pulls
"""


def align_market_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid backfill responses into price points with their matching market caps."""
    return ranges.explode_price_points(
        ranges.judge(open_tables(spark, folder).ranges())
    )


ALIGN_MARKET_CAPS_SQL = sql.RANGE_POINTS


def filter_time_range(
    spark: SparkSession, folder: str, clock: datetime = NEXT_CLOCK
) -> DataFrame:
    """Filter backfilled price points to the last four days."""
    return ranges.between(align_market_caps(spark, folder), clock - 4 * DAY, clock)


FILTER_TIME_RANGE_SQL = f"""
SELECT * FROM ({sql.RANGE_POINTS})
WHERE timestamp_utc BETWEEN TIMESTAMP '2024-01-29' AND TIMESTAMP '2024-02-02'
"""


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate price points by asset and timestamp, keeping the first and its payload ID."""
    return ranges.history_rows(ranges.judge(open_tables(spark, folder).ranges()))


DEDUP_KEEP_FIRST_SQL = sql.DEDUPLICATED_POINTS


def write_hourly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Import live rows into a lake and read them back with their hourly partition columns."""
    lake = scratch_lake(spark)
    ingestion.import_live(lake, open_tables(spark, folder).live())
    return lake.live.read().drop("payload_id")


WRITE_HOURLY_PARTITIONS_SQL = f"SELECT *, {sql.HOUR_PARTITION_COLUMNS} FROM bronze_live"


def write_history_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Import history rows into a lake, clustered by asset and time, and read them back."""
    lake = scratch_lake(spark)
    ingestion.import_history(lake, open_tables(spark, folder).history())
    return lake.history.read().select(schemas.HISTORY.names)


WRITE_HISTORY_BY_ASSET_SQL = "SELECT * FROM bronze_history"


def filter_asset_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Give the live rows of the tracked assets."""
    tables = open_tables(spark, folder)
    return filter_by_assets(tables.live(), tables.tracked())


FILTER_ASSET_UNIVERSE_SQL = f"SELECT * FROM bronze_live WHERE {sql.TRACKED_FILTER}"


def normalize_live(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize live rows to the silver schema."""
    return normalize_live_quotes(open_tables(spark, folder).live())


NORMALIZE_LIVE_SQL = f"SELECT * FROM ({sql.QUOTES}) WHERE data_source = 'live'"


def normalize_history(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize history rows to the silver schema."""
    return normalize_history_quotes(open_tables(spark, folder).history())


NORMALIZE_HISTORY_SQL = f"SELECT * FROM ({sql.QUOTES}) WHERE data_source = 'historical'"


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of live and historical quotes before silver deduplication."""
    return open_tables(spark, folder).quotes()


UNION_SOURCES_SQL = sql.QUOTES


def filter_recent(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the silver rows in the 7-day serving window, with timestamps in local time."""
    return gold.get_served_quotes(open_tables(spark, folder).bronze(), clock)


FILTER_RECENT_SQL = f"SELECT coin_id, price, market_cap, observed_at FROM ({sql.GOLD})"


def latest_per_asset(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the latest gold row for each asset."""
    return open_tables(spark, folder).gold(clock).latest()


LATEST_PER_ASSET_SQL = sql.LATEST


def default_asset(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """Return the asset that the dashboard selects by default."""
    return serving.get_default_asset(
        open_tables(spark, folder).gold(clock).quotes(), asset
    )


DEFAULT_ASSET_SQL = f"SELECT ({sql.SELECTED_ASSET}) AS coin_id"


def current_quote(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """Return the latest gold row for the selected asset."""
    selected_asset = default_asset(spark, folder, clock, asset).first()["coin_id"]
    return open_tables(spark, folder).gold(clock).of_asset(selected_asset).latest()


CURRENT_QUOTE_SQL = (
    f"SELECT * FROM ({sql.LATEST}) WHERE coin_id = ({sql.SELECTED_ASSET})"
)


def selected_vs_others(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """Return the two dominance chart slices: the selected asset and all others combined."""
    latest_quotes = open_tables(spark, folder).gold(clock).latest_quotes()
    return serving.DashboardPage.open(latest_quotes, asset).dominance()


SELECTED_VS_OTHERS_SQL = (
    f"SELECT * FROM ({DOMINANCE_SPLIT_SQL}) WHERE coin_id = ({sql.SELECTED_ASSET})"
)
