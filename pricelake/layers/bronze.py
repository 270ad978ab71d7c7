"""Bronze layer: raw quotes from the hourly feed and from backfills."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from pricelake.functions.times import (
    EPOCH,
    SECOND,
    as_utc,
    from_epoch,
    timestamp_literal,
)

LIVE = "live"
HISTORICAL = "historical"

# The feed uses 0 as a sentinel for a missing price or timestamp, so 0 is treated as invalid.
HAS_TIME = "observed_at > TIMESTAMP_NTZ'1970-01-01 00:00:00'"
HAS_PRICE = "price > 0"

# Projections from each bronze table to the silver schema. Out-of-range timestamps become null.
LIVE_QUOTE_EXPRS = (
    "coin_id",
    "price",
    "market_cap",
    "timestampadd(MICROSECOND, try_multiply(timestamp_s, 1000000L), TIMESTAMP_NTZ'1970-01-01')"
    " AS observed_at",
    f"'{LIVE}' AS data_source",
)
HISTORY_QUOTE_EXPRS = (
    "coin_id",
    "price_usd AS price",
    "market_cap",
    "CAST(timestamp_utc AS TIMESTAMP_NTZ) AS observed_at",
    f"'{HISTORICAL}' AS data_source",
)

# Limits the broadcast of asset ID hashes to 16 MB.
_MAX_BROADCAST_ASSETS = 2_000_000


def normalize_live_quotes(live_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project live rows to the silver schema, followed by any extra SQL expressions."""
    return live_df.selectExpr(*LIVE_QUOTE_EXPRS, *extra_exprs)


def normalize_history_quotes(history_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project history rows to the silver schema, followed by any extra SQL expressions."""
    return history_df.selectExpr(*HISTORY_QUOTE_EXPRS, *extra_exprs)


def filter_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the quotes with a valid price and timestamp."""
    return quotes_df.filter(f"{HAS_PRICE} AND {HAS_TIME}")


def get_live_prices(live_df: DataFrame) -> DataFrame:
    """Return the asset, timestamp and price of valid live rows, including duplicates."""
    return filter_valid_quotes(normalize_live_quotes(live_df)).select(
        "coin_id", "observed_at", "price"
    )


def deduplicate_live_quotes(live_df: DataFrame) -> DataFrame:
    """Deduplicate live quotes, adding the occurrence count and first and last fetch times."""
    return live_df.groupBy(
        "coin_id", "timestamp_s", "price", "market_cap", "total_volume"
    ).agg(
        expr("count(*) AS copies"),
        expr("min(fetched_at) AS first_fetched_at"),
        expr("max(fetched_at) AS last_fetched_at"),
    )


def filter_by_assets(df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Return the rows whose ``coin_id`` is in ``assets_df``.

    The asset list grows with the lake, so Spark decides whether it is small enough to broadcast.
    """
    return df.join(assets_df, "coin_id", "left_semi").select(df.columns)


def prefilter_by_assets(df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``assets_df``, without shuffling ``df``.

    Semi-join on asset ID hashes if they are few enough to broadcast; else return ``df`` unchanged.
    """
    hashes_df = assets_df.select(xxhash64("coin_id").alias("_asset"))
    collected_hashes = hashes_df.limit(_MAX_BROADCAST_ASSETS + 1).toArrow()
    if len(collected_hashes) > _MAX_BROADCAST_ASSETS:
        return df
    broadcast_df = broadcast(df.sparkSession.createDataFrame(collected_hashes))
    return df.join(broadcast_df, xxhash64("coin_id") == col("_asset"), "left_semi")


@dataclass(frozen=True)
class Bronze:
    """The live and history bronze tables, as batch or streaming DataFrames."""

    live: DataFrame
    history: DataFrame

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> "Bronze":
        """Filter to rows from ``start`` (inclusive) to ``end`` (exclusive).

        The filters use the stored timestamp columns so they are pushed down to the Parquet scans.
        """
        live_df, history_df = self.live, self.history
        if start is not None:
            live_df = live_df.filter(f"timestamp_s >= {_ceil_epoch_seconds(start)}")
            history_df = history_df.filter(
                col("timestamp_utc") >= timestamp_literal(start)
            )
        if end is not None:
            live_df = live_df.filter(f"timestamp_s < {_ceil_epoch_seconds(end)}")
            history_df = history_df.filter(
                col("timestamp_utc") < timestamp_literal(end)
            )
        return Bronze(live_df, history_df)

    def quotes(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the rows :meth:`between` two times in the silver schema, including duplicates."""
        filtered = self.between(start, end)
        return normalize_live_quotes(filtered.live).unionByName(
            normalize_history_quotes(filtered.history)
        )

    def known_at(self, as_of: datetime) -> "Bronze":
        """Return the live rows fetched by ``as_of`` and all history, which has no fetch time."""
        return Bronze(
            self.live.filter(col("fetched_at") <= timestamp_literal(as_of)),
            self.history,
        )

    def only_sound(self) -> "Bronze":
        """Filter to rows with a valid price and timestamp."""
        return Bronze(
            self.live.filter("price > 0").filter(
                from_epoch("timestamp_s") > timestamp_literal(EPOCH)
            ),
            self.history.filter("price_usd > 0").filter(
                col("timestamp_utc") > timestamp_literal(EPOCH)
            ),
        )

    def unsound_rows(self) -> DataFrame:
        """Return rows with an invalid price or timestamp, with their source and ``reason``."""
        quotes_df = normalize_live_quotes(
            self.live, "total_volume", "fetched_at"
        ).unionByName(normalize_history_quotes(self.history), allowMissingColumns=True)
        reason = f"""CASE WHEN ({HAS_TIME}) IS NOT TRUE THEN 'no_time'
                          WHEN ({HAS_PRICE}) IS NOT TRUE THEN 'no_price' END"""
        return quotes_df.withColumn("reason", expr(reason)).filter("reason IS NOT NULL")

    def of_asset(self, coin_id: str | None) -> "Bronze":
        """Filter to a single asset. No rows match if ``coin_id`` is None."""
        matches_asset = col("coin_id") == lit(coin_id)
        return Bronze(
            self.live.filter(matches_asset), self.history.filter(matches_asset)
        )


def _ceil_epoch_seconds(dt: datetime) -> int:
    return math.ceil((as_utc(dt) - EPOCH) / SECOND)
