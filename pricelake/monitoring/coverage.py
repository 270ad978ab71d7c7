"""Reports on the lake's asset and time coverage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    isnull,
    lag,
    lit,
    when,
    xxhash64,
)

from pricelake.analytics import daily
from pricelake.functions.times import (
    DAY,
    HOUR,
    elapsed,
    interval_literal,
    timestamp_literal,
    period_number,
)
from pricelake.layers.bronze import (
    HAS_PRICE,
    HAS_TIME,
    HISTORICAL,
    LIVE,
    filter_valid_quotes,
)

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def asset_coverage(
    quotes: DataFrame,
    tracked_assets: DataFrame,
    as_of: datetime,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Return bronze row counts, time range and freshness for every tracked or stored asset."""
    valid_observed_at = f"IF({HAS_PRICE} AND {HAS_TIME}, observed_at, NULL)"
    asset_stats = quotes.groupBy("coin_id").agg(
        expr(f"count_if(data_source = '{LIVE}') AS live_rows"),
        expr(f"count_if(data_source = '{HISTORICAL}') AS history_rows"),
        expr(f"min({valid_observed_at}) AS first_at"),
        expr(f"max({valid_observed_at}) AS last_at"),
    )
    freshness = (
        when(isnull("last_at"), "never")
        .when(col("last_at") < timestamp_literal(as_of - stale_after), "stale")
        .otherwise("fresh")
    )
    return asset_stats.join(
        tracked_assets.withColumn("is_tracked", lit(True)), "coin_id", "full"
    ).select(
        "coin_id",
        expr("is_tracked IS NOT NULL AS is_tracked"),
        expr("coalesce(live_rows, 0) AS live_rows"),
        expr("coalesce(history_rows, 0) AS history_rows"),
        "first_at",
        "last_at",
        freshness.alias("freshness"),
    )


def find_series_gaps(
    quotes: DataFrame, gap_threshold: timedelta = 25 * HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between an asset's consecutive valid quotes.

    Such a gap cannot fit inside a time bucket of width ``gap_threshold``, so only the first and
    last timestamps of each bucket are shuffled.
    """
    buckets = (
        filter_valid_quotes(quotes)
        .groupBy("coin_id", period_number("observed_at", gap_threshold))
        .agg(expr("min(observed_at) AS gap_end"), expr("max(observed_at) AS last_at"))
    )
    prev_last_at = lag("last_at").over(Window.partitionBy("coin_id").orderBy("gap_end"))
    return (
        buckets.select("coin_id", prev_last_at.alias("gap_start"), "gap_end")
        .filter(col("gap_end") > col("gap_start") + interval_literal(gap_threshold))
        .withColumn("gap_hours", elapsed("gap_start", "gap_end", HOUR))
    )


def estimate_active_assets(
    quotes: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate, per day, the distinct assets quoted in each trailing window in ``window_days``.

    Each day is aggregated into one HyperLogLog sketch, and longer windows union those sketches.
    """
    sketches = (
        daily.with_quote_date(filter_valid_quotes(quotes))
        .groupBy("quote_date")
        .agg(hll_sketch_agg(xxhash64("coin_id"), _HLL_LG_CONFIG_K).alias("assets"))
    )
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, assets, NULL))) assets_{days}d"
        )
        for days in window_days
    )
    return (
        sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy(expr("date_add(quote_date, age) AS quote_date"))
        .agg(expr("min(age) = 0 AS is_active"), *estimates)
        .filter("is_active")
        .drop("is_active")
    )
