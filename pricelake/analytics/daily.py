"""Aggregate quotes to one row per asset and UTC day.

Most of the aggregation happens map-side, before the shuffle. The result has at most one row per
calendar day for any asset, so windows partitioned by asset are safe from skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, lag, sort_array, struct

from pricelake.layers import silver
from pricelake.layers.bronze import filter_valid_quotes
from pricelake.operators.winners import deduplicate

KEY = ("coin_id", "quote_date")


def clipped_return(limit: float) -> str:
    """Build SQL for a log return feature, clipped so that one bad price cannot dominate a mean."""
    return f"greatest(-{limit}D, least({limit}D, log_return))"


def with_quote_date(quotes: DataFrame) -> DataFrame:
    """Add ``quote_date``, the UTC date of the quote."""
    return quotes.withColumn("quote_date", expr("CAST(observed_at AS DATE)"))


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest valid quote per asset and day. Accepts unmerged bronze quotes."""
    tiebreakers = [name for name in silver.PREFERENCE if name in quotes.columns]
    closes = deduplicate(
        with_quote_date(filter_valid_quotes(quotes)), KEY, ["observed_at", *tiebreakers]
    )
    return closes.drop("observed_at", "data_source")


def flag_price_spikes(closes: DataFrame, factor: float = 4.0) -> DataFrame:
    """Add ``is_spike`` for closes over ``factor`` times above or below the centred 5-row median.

    Provider errors revert within a day. A sustained move shifts the median and is not flagged.
    """
    window = Window.partitionBy("coin_id").orderBy("quote_date").rowsBetween(-2, 2)
    median_low = "around[(size(around) - 1) div 2]"
    median_high = "around[size(around) div 2]"
    return (
        closes.withColumn("around", sort_array(collect_list("price").over(window)))
        .withColumn(
            "is_spike",
            expr(
                f"price > {factor}D * {median_high} OR {factor}D * price < {median_low}"
            ),
        )
        .drop("around")
    )


def join_previous_day(daily_df: DataFrame) -> DataFrame:
    """Add the asset's row for the previous calendar day as ``before``; drop rows without one."""
    previous_row = lag(struct("*")).over(
        Window.partitionBy("coin_id").orderBy("quote_date")
    )
    return daily_df.withColumn("before", previous_row).filter(
        "datediff(quote_date, before.quote_date) = 1"
    )


def compute_log_returns(quotes: DataFrame) -> DataFrame:
    """Compute the close-to-close ``log_return``, for consecutive calendar days only."""
    return join_previous_day(get_daily_closes(quotes.drop("market_cap"))).selectExpr(
        *KEY, "ln(price / before.price) AS log_return"
    )


def market_caps(merged: DataFrame) -> DataFrame:
    """Return the latest positive market cap per asset and day from merged quotes."""
    return (
        with_quote_date(merged.filter("market_cap > 0"))
        .groupBy(*KEY)
        .agg(expr("max_by(market_cap, observed_at) AS market_cap"))
    )
