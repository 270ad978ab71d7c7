"""Streaming jobs that maintain the latest quotes and OHLC candles."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide
from pyspark.sql.streaming import StreamingQuery

from pricelake import schemas
from pricelake.analytics.candles import ohlc_aggregates
from pricelake.functions.times import DAY, HOUR, SECOND, period_start
from pricelake.lake import Lake
from pricelake.layers import serving, silver
from pricelake.layers.bronze import get_live_prices, normalize_live_quotes
from pricelake.operators.winners import deduplicate
from pricelake.sources.scratch import materialize
from pricelake.sources.versioned_table import VersionedTable
from pricelake.streaming import runner

LATEST_QUOTES_SCHEMA = schemas.schema(schemas.PRICES, market_cap=schemas.DOUBLE)
CANDLES_SCHEMA = schemas.schema(
    coin_id=schemas.TEXT,
    period_start=schemas.TIME,
    open_price=schemas.DOUBLE,
    high_price=schemas.DOUBLE,
    low_price=schemas.DOUBLE,
    close_price=schemas.DOUBLE,
    quotes=schemas.LONG,
)
CANDLE_PERIOD = 4 * HOUR


def latest_quotes(lake: Lake) -> VersionedTable:
    """Return the table holding the latest live quote for each asset."""
    return lake.table("market/latest_quotes", LATEST_QUOTES_SCHEMA)


def maintain_latest_quotes(
    lake: Lake, live_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`latest_quotes` up to date. An older quote never replaces a newer one."""
    target_table = latest_quotes(lake)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        combined_df = target_table.read().unionByName(batch_df)
        target_table.replace(
            deduplicate(
                combined_df, ["coin_id"], ["observed_at", "price", "market_cap"]
            )
        )

    quote_stream = normalize_live_quotes(live_stream).drop("data_source")
    return runner.start(
        quote_stream, process_batch, lake.checkpoint("latest_quotes"), every
    )


def current_composition(lake: Lake) -> DataFrame:
    """Return the latest quotes with each asset's share of total market cap and its rank."""
    latest_df = latest_quotes(lake).read()
    share_pct = try_divide(
        expr("100 * market_cap"), latest_df.selectExpr("sum(market_cap)").scalar()
    )
    ranked_df = serving.rank_by_market_cap(latest_df)
    return ranked_df.select(
        *latest_df.columns, share_pct.alias("share_pct"), "cap_rank"
    )


def candles_table(lake: Lake, period: timedelta = CANDLE_PERIOD) -> VersionedTable:
    """Return the table holding one OHLC candle per asset and period."""
    table_name = f"market/{_candle_table_name(period)}"
    return lake.table_by_time(table_name, CANDLES_SCHEMA, ("coin_id", "period_start"))


def candle_quotes_table(
    lake: Lake, period: timedelta = CANDLE_PERIOD
) -> VersionedTable:
    """Return the state table of quotes used to compute :func:`candles_table`."""
    table_name = f"state/{_candle_table_name(period)}_prices"
    return lake.table_by_time(table_name, schemas.PRICES, silver.KEY, prefer=("price",))


def maintain_candles(
    lake: Lake,
    live_stream: DataFrame,
    period: timedelta = CANDLE_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Keep :func:`candles_table` up to date, correcting candles on late or revised quotes.

    A revised price can raise a candle's low, which cannot be derived from the aggregate alone. The
    underlying quotes are therefore stored too, and each micro-batch recomputes the affected candles.
    """
    if DAY % period:
        raise ValueError("A day must be a whole number of candle periods")
    target_table = candles_table(lake, period)
    prices_table = candle_quotes_table(lake, period)
    candle_start = period_start("observed_at", period)
    key_columns = list(target_table.key)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        prices_table.append(silver.deduplicate_prices(batch_df))
        affected_keys_df = materialize(
            batch_df.withColumn("period_start", candle_start)
            .select(key_columns)
            .distinct()
        )
        partitions = prices_table.parts_of(
            affected_keys_df.selectExpr("period_start AS observed_at")
        )
        stored_prices_df = prices_table.read_offers(partitions).withColumn(
            "period_start", candle_start
        )
        affected_prices_df = silver.deduplicate_prices(
            stored_prices_df.join(affected_keys_df, key_columns, "left_semi")
        )
        by_candle = affected_prices_df.withColumn("period_start", candle_start).groupBy(
            key_columns
        )
        target_table.append(
            by_candle.agg(*ohlc_aggregates(), expr("count(*) AS quotes"))
        )

    return runner.start(
        get_live_prices(live_stream),
        process_batch,
        lake.checkpoint(_candle_table_name(period)),
        every,
    )


def _candle_table_name(period: timedelta) -> str:
    return f"candles_{period // SECOND}s"
