"""Trend indicators that complement the gold layer's row-based moving average."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, log, regr_intercept, regr_slope, when

from pricelake.functions.times import (
    DAY,
    elapsed,
    interval_literal,
    timestamp_literal,
    period_number,
)
from pricelake.operators.series import RunningAggregate, Series
from pricelake.operators.smoothing import exponential_average

_QUOTE_COLUMNS = ("coin_id", "observed_at", "price")


def compute_rolling_24h_average(prices: Series) -> DataFrame:
    """Compute the trailing 24-hour quote count and mean price for each quote.

    A sliding range frame would re-sum a full day for every row, which is slow for frequently quoted
    assets. Instead, the window is split into two running sums: the start of the current calendar
    day and the end of the previous one. Nothing is subtracted, so no precision is lost.
    """
    today_price = expr("IF(is_echo, NULL, price)")
    yesterday_price = expr("IF(is_echo, price, 0)")
    running_sums = (
        prices.with_echoes(DAY)
        .map(lambda df: df.withColumn("day", period_number("observed_at", DAY)))
        .running(
            within=["day"],
            total=RunningAggregate(F.sum, today_price),
            quotes=RunningAggregate(F.sum, expr("IF(is_echo, 0L, 1L)")),
            earlier_total=RunningAggregate(F.sum, yesterday_price, backward=True),
            earlier_quotes=RunningAggregate(
                F.sum, expr("IF(is_echo, 1L, 0L)"), backward=True
            ),
        )
    )
    return (
        running_sums.rows()
        .filter("NOT is_echo")
        .selectExpr(
            *_QUOTE_COLUMNS,
            "quotes + earlier_quotes AS quotes_24h",
            "(total + earlier_total) / (quotes + earlier_quotes) AS avg_price_24h",
        )
    )


def compute_price_change(
    prices: Series, min_lag: timedelta = DAY, max_lag: timedelta = 2 * DAY
) -> DataFrame:
    """Compute each quote's change from the latest quote ``min_lag`` to ``max_lag`` before it."""
    base_quote = expr("struct(observed_at AS base_at, price AS base_price)")
    with_base = (
        prices.map(lambda df: df.withColumn("quote", base_quote))
        .with_echoes(min_lag)
        .running(base=RunningAggregate(F.max, expr("IF(is_echo, quote, NULL)")))
    )
    is_recent = col("base.base_at") >= col("observed_at") - interval_literal(max_lag)
    return (
        with_base.rows()
        .filter("NOT is_echo")
        .withColumn("base", when(is_recent, col("base")))
        .select(*_QUOTE_COLUMNS, "base.*")
        .withColumn("change_pct", expr("100 * (price - base_price) / base_price"))
    )


def compute_ema(prices: Series, span: int = 25) -> DataFrame:
    """Add ``ema``, the exponential moving average of the price with a span of ``span`` rows."""
    return (
        exponential_average(prices, "price", 2 / (span + 1), "ema")
        .rows()
        .select(*_QUOTE_COLUMNS, "ema")
    )


def detect_crossovers(trends: Series) -> DataFrame:
    """Return the gold rows where the price crosses its moving average."""

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "previous_at": lag("observed_at").over(window),
                "previous_direction": lag("direction").over(window),
            }
        )

    def with_direction(df: DataFrame) -> DataFrame:
        nonzero_changes = df.filter("price > 0 AND pct_change_24h != 0")
        return nonzero_changes.withColumn(
            "direction", expr("IF(pct_change_24h > 0, 'up', 'down')")
        )

    return (
        trends.map(with_direction)
        .trailing(1, with_previous)
        .rows()
        .filter("direction != previous_direction")
        .select(
            "coin_id",
            "observed_at",
            "previous_at",
            "direction",
            "price",
            "moving_avg_24h",
        )
    )


def fit_trend_lines(
    merged: DataFrame, as_of: datetime, min_quotes: int = 24
) -> DataFrame:
    """Fit a log-linear least-squares trend per asset; evaluate it at ``as_of`` and a day later."""
    elapsed_days = elapsed(timestamp_literal(as_of), "observed_at", DAY)
    log_price = log("price")
    regressions = merged.groupBy("coin_id").agg(
        expr("count(*) AS quotes"),
        expr("IF(min(price) = max(price), min(price), NULL) AS constant"),
        regr_slope(log_price, elapsed_days).alias("slope"),
        regr_intercept(log_price, elapsed_days).alias("level"),
    )
    return regressions.filter(f"quotes >= {min_quotes}").selectExpr(
        "coin_id",
        "quotes",
        "IF(constant IS NULL, exp(slope), 1D) AS daily_growth",
        "coalesce(constant, exp(level)) AS fitted_price",
        "coalesce(constant, exp(level + slope)) AS forecast_price",
    )
