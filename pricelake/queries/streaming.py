"""Queries that run each streaming job until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.layers.bronze import Bronze
from pricelake.queries import shared_sql as sql
from pricelake.queries.ingestion import INGESTED_COLUMNS
from pricelake.queries.inputs import CLOCK, open_tables, scratch_lake
from pricelake.streaming import alerts, gold, ingestion, market, sessions


def stream_ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming snapshot responses to the live table with exactly-once semantics."""
    tables = open_tables(spark, folder)
    lake = scratch_lake(spark)
    snapshot_stream = tables.land_snapshots(lake).stream()
    ingestion.ingest_snapshots(lake, snapshot_stream, tables.tracked).awaitTermination()
    return lake.live.read().select(*INGESTED_COLUMNS)


STREAM_INGEST_SNAPSHOTS_SQL = sql.INGESTED


def stream_backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history table incrementally as backfill responses arrive."""
    tables = open_tables(spark, folder)
    lake = scratch_lake(spark)
    ingestion.backfill(
        lake, tables.land_ranges(lake).stream(), tables.tracked
    ).awaitTermination()
    return lake.history.read().select(schemas.HISTORY.names)


STREAM_BACKFILL_HISTORY_SQL = sql.BACKFILLED


def stream_late_and_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain silver from both bronze streams, deduplicating rows and accepting all late data."""
    tables = open_tables(spark, folder)
    lake = scratch_lake(spark)
    bronze_streams = Bronze(
        tables.stream("bronze_live"), tables.stream("bronze_history")
    )
    ingestion.maintain_silver(lake, bronze_streams.quotes()).awaitTermination()
    return lake.silver.read()


STREAM_LATE_AND_REPLAYED_SQL = sql.SILVER


def stream_refresh_gold(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Refresh gold and run quality checks as live quotes arrive."""
    tables = open_tables(spark, folder)
    lake = scratch_lake(spark)
    live_stream = tables.stream("bronze_live")
    gold.maintain_gold(
        lake, live_stream, tables.bronze, lambda: clock, gate=False
    ).awaitTermination()
    return lake.gold.read()


STREAM_REFRESH_GOLD_SQL = sql.GOLD


def stream_market_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each asset's latest live quote, market share and market cap rank."""
    live_stream = open_tables(spark, folder).stream("bronze_live")
    lake = scratch_lake(spark)
    market.maintain_latest_quotes(lake, live_stream).awaitTermination()
    return market.current_composition(lake)


STREAM_MARKET_COMPOSITION_SQL = """
WITH latest AS (
    SELECT coin_id, make_timestamp(timestamp_s * 1000000) AS observed_at, price, market_cap
    FROM bronze_live
    QUALIFY row_number() OVER (
        PARTITION BY coin_id
        ORDER BY timestamp_s DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
)
SELECT *, 100 * market_cap / nullif(sum(market_cap) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id) AS cap_rank
FROM latest
"""


def stream_price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain four-hour OHLC candles per asset, updating them for late and revised quotes."""
    live_stream = open_tables(spark, folder).stream("bronze_live")
    lake = scratch_lake(spark)
    market.maintain_candles(lake, live_stream).awaitTermination()
    return market.candles_table(lake).read()


STREAM_PRICE_CANDLES_SQL = f"""
SELECT coin_id, time_bucket(INTERVAL 4 HOUR, observed_at) AS period_start,
       arg_min(price, observed_at) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, observed_at) AS close_price, count(*) AS quotes
FROM ({sql.LIVE_PRICES}) GROUP BY ALL
"""


def stream_deviation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain alerts for live prices that deviate more than 5% from their moving average."""
    live_stream = open_tables(spark, folder).stream("bronze_live")
    lake = scratch_lake(spark)
    alerts.maintain_alerts(lake, live_stream).awaitTermination()
    return alerts.alerts_table(lake).read()


STREAM_DEVIATION_ALERTS_SQL = f"""
WITH averaged AS (
    SELECT *, avg(price) OVER (PARTITION BY coin_id ORDER BY observed_at ROWS 24 PRECEDING) AS mean
    FROM ({sql.LIVE_PRICES})
), judged AS (
    SELECT *, 100 * (price - mean) / mean AS deviation_pct,
           CASE WHEN round(deviation_pct, 6) > 5 THEN 'above'
                WHEN round(deviation_pct, 6) < -5 THEN 'below' END AS side
    FROM averaged
)
SELECT coin_id, observed_at, side, price, mean AS moving_avg, deviation_pct FROM judged
QUALIFY side IS NOT NULL
    AND side IS DISTINCT FROM lag(side) OVER (PARTITION BY coin_id ORDER BY observed_at)
"""


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each asset's live rows by fetch time to detect feed outages as they occur."""
    live_stream = open_tables(spark, folder).stream("bronze_live")
    lake = scratch_lake(spark)
    sessions.maintain_sessions(lake, live_stream).awaitTermination()
    return sessions.sessions_table(lake).read()


STREAM_FEED_SESSIONS_SQL = """
WITH marked AS (
    SELECT coin_id, fetched_at,
           fetched_at - INTERVAL 90 MINUTE
               > lag(fetched_at) OVER (PARTITION BY coin_id ORDER BY fetched_at) AS after_pause
    FROM bronze_live
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY coin_id ORDER BY fetched_at) AS run
    FROM marked
)
SELECT coin_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS row_count
FROM numbered GROUP BY coin_id, run
"""
