"""Data quality checks for stored prices: conflicts, source discrepancies and outliers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, first, sort_array, struct

from pricelake.functions.quantiles import approx_quantiles
from pricelake.functions.times import HOUR, elapsed, interval_literal, timestamp_literal
from pricelake.layers import silver
from pricelake.layers.bronze import HISTORICAL, LIVE, filter_valid_quotes
from pricelake.layers.gold import DEFAULT_RULES, GoldRules
from pricelake.operators.series import RunningAggregate, Series


def audit_deduplication(quotes: DataFrame) -> DataFrame:
    """Count the bronze rows that silver deduplication keeps and drops, by asset and reason."""
    versions = quotes.groupBy(*silver.KEY, *silver.PREFERENCE).agg(
        expr("count(*) AS copies")
    )
    key_stats = versions.groupBy(*silver.KEY).agg(
        F.max(struct(*silver.PREFERENCE, "copies")).alias("winner"),
        expr("sum(copies) AS rows"),
        expr(f"sum(IF(data_source = '{HISTORICAL}', copies, 0)) AS historical"),
    )
    return (
        key_stats.groupBy("coin_id")
        .agg(
            expr("sum(rows) AS input_rows"),
            expr("count(*) AS kept_rows"),
            expr(
                f"sum(IF(winner.data_source = '{LIVE}', historical, 0)) AS displaced_rows"
            ),
            expr("sum(winner.copies - 1) AS repeated_rows"),
        )
        .selectExpr(
            "*",
            "input_rows - kept_rows - displaced_rows - repeated_rows conflicting_rows",
        )
    )


def reconcile_sources(
    quotes: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Match each historical price to the live price nearest in time, within ``tolerance``.

    Both sources are sorted into one series, so the match is either the previous or the next
    live row. This avoids a range join.
    """
    combined = Series.of(
        filter_valid_quotes(quotes).drop("market_cap"), ["price"], apart=["data_source"]
    )
    live_quote = expr(f"IF(data_source = '{LIVE}', struct(observed_at, price), NULL)")
    with_neighbours = combined.running(
        before=RunningAggregate(F.max, live_quote),
        after=RunningAggregate(F.min, live_quote, backward=True),
    )
    nearest = """IF(after.observed_at - observed_at < observed_at - before.observed_at,
                    after, coalesce(before, after))"""
    return (
        with_neighbours.rows()
        .filter(f"data_source = '{HISTORICAL}'")
        .withColumn("live", expr(nearest))
        .filter(
            expr("abs(live.observed_at - observed_at)") <= interval_literal(tolerance)
        )
        .selectExpr(
            "coin_id",
            "observed_at AS history_at",
            "live.observed_at AS live_at",
            "price AS history_price",
            "live.price AS live_price",
            "100 * (live.price - price) / price AS diff_pct",
            "live.observed_at = observed_at AS same_time",
        )
    )


def detect_spikes(
    prices: Series,
    factor: float = 4.0,
    preceding_rows: int = 24,
    min_preceding_rows: int = 5,
) -> DataFrame:
    """Find quotes more than ``factor`` times above or below the median of the preceding prices.

    The median lies between the window's min and max, so it is only computed for quotes that are
    outliers relative to one of those bounds.
    """

    def with_preceding_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-preceding_rows, -1)
        return df.withColumn("earlier", collect_list("price").over(lookback_window))

    def is_outlier(low: str, high: str) -> str:
        return f"price > {factor}D * {low} OR price < {high} / {factor}D"

    median = "(get(earlier, (size(earlier) - 1) div 2) + get(earlier, size(earlier) div 2)) / 2"
    return (
        prices.trailing(preceding_rows, with_preceding_prices)
        .rows()
        .filter(f"size(earlier) >= {min_preceding_rows}")
        .filter(is_outlier("array_min(earlier)", "array_max(earlier)"))
        .withColumn("earlier", sort_array("earlier"))
        .selectExpr("coin_id", "observed_at", "price", f"{median} AS median_price")
        .filter(is_outlier("median_price", "median_price"))
        .withColumn("direction", expr("IF(price > median_price, 'up', 'down')"))
    )


def deviation_quantiles(trends: DataFrame) -> DataFrame:
    """Return quantiles of gold rows' deviation from their moving averages, per local date."""
    return (
        trends.filter("pct_change_24h IS NOT NULL")
        .groupBy(expr("date(observed_at) AS local_date"))
        .agg(
            expr("count(*) AS row_count"),
            *approx_quantiles("pct_change_24h", p01=0.01, p50=0.5, p99=0.99),
        )
    )


def moving_average_spans(
    working_set: Series, as_of: datetime, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Report how many hours the gold "24h" moving averages actually span, per served asset.

    The windows are row-based, so gaps lengthen them and overlapping sources shorten them.
    ``misleading_rows`` counts windows that span less than 12 or more than 48 hours.
    """

    def with_window_span(df: DataFrame, window: WindowSpec) -> DataFrame:
        window_start = first("observed_at").over(
            window.rowsBetween(-rules.preceding_rows, 0)
        )
        is_served = col("observed_at") >= timestamp_literal(rules.served_from(as_of))
        return df.withColumn(
            "hours", elapsed(window_start, "observed_at", HOUR)
        ).filter(is_served)

    def aggregate_by_asset(df: DataFrame) -> DataFrame:
        return df.groupBy("coin_id").agg(
            expr("count(*) AS gold_rows"),
            expr("count_if(hours NOT BETWEEN 12 AND 48) AS misleading_rows"),
            expr("min(hours) AS shortest_hours"),
            expr("max(hours) AS longest_hours"),
            expr("max_by(hours, observed_at) AS current_hours"),
        )

    return working_set.trailing(rules.preceding_rows, with_window_span).summarize(
        aggregate_by_asset
    )
