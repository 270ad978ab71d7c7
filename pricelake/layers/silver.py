"""Silver: live and historical quotes, deduplicated to one row per asset and timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricelake import schemas
from pricelake.layers.bronze import (
    HISTORY_QUOTE_EXPRS,
    LIVE,
    LIVE_QUOTE_EXPRS,
    Bronze,
    normalize_history_quotes,
    normalize_live_quotes,
    filter_valid_quotes,
)
from pricelake.operators.series import Series
from pricelake.operators.winners import deduplicate_sql, deduplicate, precedence_key
from pricelake.sources import views
from pricelake.sources.versioned_table import VersionedTable

VIEW = "silver_prices"
KEY = ("coin_id", "observed_at")

# Deduplication keeps the entire row that sorts highest on these columns: 'live' takes precedence
# over 'historical', then price and market cap break ties.
PREFERENCE = ("data_source", "price", "market_cap")


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate by asset and timestamp, without filtering out nulls, zeros or 1970 timestamps."""
    return deduplicate(quotes, KEY, PREFERENCE)


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices from a single source, keeping the highest per asset and timestamp."""
    return prices.groupBy(*KEY).agg(F.max("price").alias("price"))


def build_valid_series(
    bronze: Bronze,
    include_market_cap: bool = False,
    start: datetime | None = None,
    end: datetime | None = None,
) -> Series:
    """Build the deduplicated series of valid prices and timestamps used for analytics.

    Invalid rows are dropped first so that a defaulted live price cannot override a historical one.
    """
    quotes = filter_valid_quotes(bronze.quotes(start, end))
    if include_market_cap:
        series = Series.of(quotes, PREFERENCE)
    else:
        series = Series.of(quotes.drop("market_cap"), PREFERENCE[:-1])
    return series.map(lambda df: df.drop("data_source"))


def with_ingestion_stats(bronze: Bronze) -> DataFrame:
    """Return silver with the live row count and first fetch time for each asset and timestamp."""
    quotes = normalize_live_quotes(bronze.live, "fetched_at").unionByName(
        normalize_history_quotes(bronze.history), allowMissingColumns=True
    )
    aggregated_df = quotes.groupBy(*KEY).agg(
        F.max(precedence_key(PREFERENCE)).alias("winner"),
        expr(f"count_if(data_source = '{LIVE}') AS live_rows"),
        expr("min(fetched_at) AS first_fetched_at"),
    )
    ingestion_cols = ("live_rows", "first_fetched_at")
    return aggregated_df.select("*", "winner.*").select(
        *schemas.SILVER.names, *ingestion_cols
    )


def publish_view(
    spark: SparkSession, live_path: str, history: str | VersionedTable, name: str = VIEW
) -> None:
    """Register a temporary silver view that reads the current data of both sources on each query.

    Each source is a Parquet file or directory path; ``history`` may also be a ``VersionedTable``.
    """
    if isinstance(history, VersionedTable):
        history_sql = views.versioned_sql(history)
    else:
        history_sql = views.folder_sql(spark, history, schemas.HISTORY)
    quotes_sql = f"""
        SELECT {", ".join(LIVE_QUOTE_EXPRS)} FROM {views.folder_sql(spark, live_path, schemas.LIVE)}
        UNION ALL
        SELECT {", ".join(HISTORY_QUOTE_EXPRS)} FROM {history_sql}"""
    silver_sql = deduplicate_sql(quotes_sql, schemas.SILVER.names, KEY, PREFERENCE)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {silver_sql}")
