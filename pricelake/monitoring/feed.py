"""Health metrics for the hourly feed: completeness, lag and stale quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, zeroifnull

from pricelake.functions.quantiles import approx_quantiles
from pricelake.functions.times import (
    HOUR,
    SECOND,
    from_epoch,
    interval_literal,
    period_number,
    period_start,
)
from pricelake.operators.series import RunningAggregate, Series


def hourly_completeness(live_quotes: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Count received and missing data for every hour from the first fetch to the last."""
    asset_counts = live_quotes.groupBy(
        period_number("fetched_at", HOUR).alias("hour"), "coin_id"
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr("count_if(price IS NULL OR price = 0) AS no_price"),
        F.expr("count_if(timestamp_s = 0) AS no_time"),
    )
    count_exprs = {
        "row_count": "sum(rows)",
        "no_price_rows": "sum(no_price)",
        "no_time_rows": "sum(no_time)",
        "delivered_assets": "count(is_tracked)",
        "untracked_assets": "count_if(is_tracked IS NULL)",
    }
    hourly_counts = (
        asset_counts.join(
            tracked_assets.withColumn("is_tracked", lit(True)), "coin_id", "left"
        )
        .groupBy("hour")
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
    )
    first_hour, last_hour = (
        period_number(agg_fn("fetched_at"), HOUR) for agg_fn in (F.min, F.max)
    )
    hour_spine = live_quotes.select(
        explode(sequence(first_hour, last_hour)).alias("hour")
    )
    expected_count = tracked_assets.selectExpr("count(*)").scalar()
    return (
        hour_spine.join(hourly_counts, "hour", "left")
        .select(
            from_epoch("hour", HOUR).alias("hour_start"),
            *(zeroifnull(name).alias(name) for name in count_exprs),
        )
        .withColumn("missing_assets", expected_count - col("delivered_assets"))
    )


def lag_quantiles(live_quotes: DataFrame) -> DataFrame:
    """Return quantiles of the lag between quote time and fetch time, per ingestion hour."""
    lag = period_number("fetched_at", SECOND) - col("timestamp_s")
    return (
        live_quotes.filter("timestamp_s > 0")
        .select(period_start("fetched_at", HOUR).alias("hour_start"), lag.alias("lag"))
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("max(lag) AS max_lag_s"),
            *approx_quantiles("lag", p50_s=0.5, p95_s=0.95, p99_s=0.99),
        )
    )


def find_stale_quote_runs(
    live_quotes: DataFrame, min_duration: timedelta = 6 * HOUR
) -> DataFrame:
    """Find runs of consecutive fetches that returned the same quote timestamp for an asset."""

    def mark_run_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_repeat = F.lag("timestamp_s").over(window).eqNullSafe(col("timestamp_s"))
        return df.withColumn("started_at", when(~is_repeat, col("fetched_at")))

    def aggregate_runs(df: DataFrame) -> DataFrame:
        return df.groupBy("coin_id", "first_fetched_at", "timestamp_s").agg(
            F.expr("max(fetched_at) AS last_fetched_at"),
            F.expr("count(*) AS deliveries"),
        )

    fetches = live_quotes.select("coin_id", "fetched_at", "timestamp_s")
    runs = (
        Series.of(fetches, ["timestamp_s"], time="fetched_at")
        .trailing(1, mark_run_starts)
        .running(first_fetched_at=RunningAggregate(F.max, col("started_at")))
        .summarize(aggregate_runs)
        .filter(
            col("last_fetched_at")
            >= col("first_fetched_at") + interval_literal(min_duration)
        )
    )
    latest_fetches = live_quotes.groupBy("coin_id").agg(
        F.expr("max(fetched_at) AS newest_call")
    )
    return runs.join(latest_fetches, "coin_id").selectExpr(
        "coin_id",
        "first_fetched_at",
        "last_fetched_at",
        "timestamp_s",
        "deliveries",
        "last_fetched_at = newest_call AS is_ongoing",
    )
