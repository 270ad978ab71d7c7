"""Forward-fill gaps in irregular time series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, timestamp_diff

from pricelake.functions.times import (
    HOUR,
    MICROSECOND,
    interval_literal,
    timestamp_literal,
)
from pricelake.layers import silver
from pricelake.layers.bronze import Bronze, filter_valid_quotes
from pricelake.operators.series import RunningAggregate, Series
from pricelake.operators.winners import deduplicate


def impute_market_caps(quotes: Series) -> DataFrame:
    """Return quotes missing a market cap, with an estimate from the last known implied supply."""
    quote_with_cap = expr(
        "IF(market_cap > 0, struct(observed_at, price, market_cap), NULL)"
    )
    return (
        quotes.running(basis=RunningAggregate(F.max, quote_with_cap))
        .rows()
        .filter("(market_cap > 0) IS NOT TRUE")
        .selectExpr(
            "coin_id",
            "observed_at",
            "price",
            "basis.observed_at AS basis_at",
            "price * basis.market_cap / basis.price AS estimated_cap",
        )
    )


def resample_prices(
    bronze: Bronze,
    start: datetime,
    end: datetime,
    step: timedelta = HOUR,
    stale_after: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return each asset's latest valid quote at every ``step`` from ``start`` to ``end``.

    Quotes are bucketed to the next grid point, and only the latest one per bucket is shuffled.
    All quotes before ``start`` fall into the first bucket. Each retained quote is then
    forward-filled until the next one.
    """
    last_point = (end - start) // step
    step_micros = step // MICROSECOND
    quotes = filter_valid_quotes(
        bronze.quotes(end=start + last_point * step + MICROSECOND)
    )
    bucketed = quotes.withColumn(
        "point", timestamp_diff("MICROSECOND", timestamp_literal(start), "observed_at")
    ).withColumn(
        "point", expr(f"(greatest(point, 0) + {step_micros - 1}) div {step_micros}")
    )
    latest = deduplicate(
        bucketed, ["coin_id", "point"], ["observed_at", *silver.PREFERENCE]
    )

    window = Window.partitionBy("coin_id").orderBy("point")
    grid_at = timestamp_literal(start) + interval_literal(step) * col("point")
    return (
        latest.withColumn(
            "next_point", lead("point", default=last_point + 1).over(window)
        )
        .withColumn("point", expr("explode(sequence(point, next_point - 1))"))
        .select(
            "coin_id",
            grid_at.alias("grid_at"),
            col("observed_at").alias("quoted_at"),
            "price",
            "market_cap",
            (col("observed_at") < grid_at - interval_literal(stale_after)).alias(
                "is_stale"
            ),
        )
    )
