"""Open, high, low and close (OHLC) candles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pricelake.analytics import daily


def ohlc_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute an OHLC candle from merged quotes."""
    return [
        expr("min_by(price, observed_at) AS open_price"),
        expr("max(price) AS high_price"),
        expr("min(price) AS low_price"),
        expr("max_by(price, observed_at) AS close_price"),
    ]


def daily_candles(merged: DataFrame) -> DataFrame:
    """Return one candle per asset and UTC day with at least one quote."""
    return (
        daily.with_quote_date(merged)
        .groupBy(*daily.KEY)
        .agg(
            *ohlc_aggregates(),
            expr("avg(price) AS avg_price"),
            expr("count(*) AS quotes"),
            expr("max_by(market_cap, observed_at) AS close_market_cap"),
        )
    )
