"""Gold: recent silver rows in local time, with a moving average and the deviation from it."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    expr,
    lit,
    try_divide,
    when,
)

from pricelake import schemas
from pricelake.functions.times import (
    DAY,
    HOUR,
    as_utc,
    interval_literal,
    timestamp_literal,
    period_number,
)
from pricelake.layers import silver
from pricelake.layers.bronze import (
    HISTORICAL,
    LIVE,
    Bronze,
    normalize_history_quotes,
    normalize_live_quotes,
    prefilter_by_assets,
)
from pricelake.operators.series import Series, Lookback
from pricelake.operators.winners import deduplicate

# Averaging equal prices can introduce floating-point error, which must not count as a deviation.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GoldRules:
    """Configuration for building the gold table.

    The moving average window is row-based, so gaps lengthen its time span and overlapping sources
    shorten it. Local time is compared with the UTC clock, so the defaults serve 169 hours.
    """

    preceding_rows: int = 24
    horizon: timedelta = 7 * DAY
    utc_offset: timedelta = HOUR
    zone_name: str = "WAT"

    def served_from(self, clock: datetime) -> datetime:
        """Return the inclusive UTC start of the serving window, which has no upper bound."""
        return as_utc(clock) - self.horizon - self.utc_offset

    def in_local_time(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert ``observed_at`` and ``extra_cols`` from UTC to local time."""
        offset = interval_literal(self.utc_offset)
        return df.withColumns(
            {name: col(name) + offset for name in ("observed_at", *extra_cols)}
        )


DEFAULT_RULES = GoldRules()


def percent_deviation(price: Column, average: Column) -> Column:
    """Return the percent deviation of ``price`` from ``average``, or null if the average is 0."""
    percent = try_divide(100 * (price - average), average)
    return when(F.abs(percent) < FLOAT_TOLERANCE, 0.0).otherwise(percent)


def with_trend(series: Series, rules: GoldRules = DEFAULT_RULES) -> Series:
    """Add ``moving_avg_24h`` and the deviation from it, ``pct_change_24h``."""
    deviation = percent_deviation(col("price"), col("moving_avg_24h"))

    def add_trend_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        average = avg("price").over(window.rowsBetween(-rules.preceding_rows, 0))
        return df.withColumn("moving_avg_24h", average).withColumn(
            "pct_change_24h", deviation
        )

    prices = series.map(lambda df: df.drop("data_source"))
    return prices.trailing(rules.preceding_rows, add_trend_columns)


def get_working_set(
    bronze: Bronze,
    clock: datetime,
    rules: GoldRules = DEFAULT_RULES,
    read_quotes: Callable[[Bronze], DataFrame] = Bronze.quotes,
) -> Series:
    """Return the silver rows in the serving window, plus warm-up rows for the moving average."""
    start = rules.served_from(clock)
    warmup_df = _read_warmup_rows(
        bronze, start, start, rules.preceding_rows, read_quotes
    )
    return _with_warmup_rows(read_quotes(bronze.between(start)), warmup_df, rules)


def get_retention_set(
    bronze: Bronze, clock: datetime, rules: GoldRules = DEFAULT_RULES
) -> Series:
    """Return the working set, plus the latest rows of inactive assets in case they resume."""
    start = rules.served_from(clock)
    return _with_warmup_rows(bronze.quotes(start), bronze.quotes(end=start), rules)


def _with_warmup_rows(
    served_df: DataFrame, warmup_df: DataFrame, rules: GoldRules
) -> Series:
    quotes = served_df.selectExpr("*", "true AS is_served").union(
        warmup_df.selectExpr("*", "false")
    )
    lookback = Lookback(col("is_served"), rules.preceding_rows)
    series = Series.of(quotes, silver.PREFERENCE, warm_up=lookback)
    return series.map(lambda df: df.drop("is_served"))


def _read_warmup_rows(
    bronze: Bronze,
    served_from: datetime,
    end: datetime,
    num_timestamps: int,
    read_quotes: Callable[[Bronze], DataFrame] = Bronze.quotes,
) -> DataFrame:
    """Read rows covering each served asset's last ``num_timestamps`` timestamps before ``end``.

    A short lookback window covers an hourly feed, and its bounds are pushed down to the scans.
    Older history, of any age, is read only for served assets with too few quoted hours in that
    window.
    """
    start = end - 2 * num_timestamps * HOUR
    observed_at = col("observed_at")
    hour_bit = expr("shiftleft(1L, int(pmod(hour, 64)))")
    lookback_bit = when(
        (observed_at >= timestamp_literal(start))
        & (observed_at < timestamp_literal(end)),
        hour_bit,
    ).otherwise(0)
    sparse_assets = (
        bronze.quotes(min(start, served_from))
        .withColumn("hour", period_number(observed_at, HOUR))
        .groupBy("coin_id")
        .agg(
            F.max(observed_at).alias("newest"),
            bit_count(bit_or(lookback_bit)).alias("hours"),
        )
        .filter(
            (col("newest") >= timestamp_literal(served_from))
            & (col("hours") < num_timestamps)
        )
    )
    older_quotes = prefilter_by_assets(
        read_quotes(bronze.between(end=start)), sparse_assets
    )
    return read_quotes(bronze.between(start, end)).unionByName(older_quotes)


def compute_served_trends(
    series: Series, clock: datetime, rules: GoldRules = DEFAULT_RULES
) -> Series:
    """Compute trends for the serving window from a working set, keeping timestamps in UTC.

    The time filter is applied last so that warm-up rows contribute to the moving average.
    """
    is_served = col("observed_at") >= timestamp_literal(rules.served_from(clock))
    return with_trend(series, rules).map(lambda df: df.filter(is_served))


def to_gold_table(trends: Series, rules: GoldRules = DEFAULT_RULES) -> DataFrame:
    """Convert a trend series to local time and select the gold schema columns."""
    return rules.in_local_time(trends.rows()).select(schemas.GOLD.names)


def price_trends(
    bronze: Bronze, clock: datetime, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Build the gold table for the reference time ``clock``."""
    return to_gold_table(
        compute_served_trends(get_working_set(bronze, clock, rules), clock, rules),
        rules,
    )


def build_gold_as_of(
    bronze: Bronze, as_of: datetime, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Build gold from the rows fetched by ``as_of``, with their source and first fetch time."""
    as_of_sql = f"TIMESTAMP_NTZ'{as_utc(as_of)}'"

    def read_quotes_with_age(snapshot: Bronze) -> DataFrame:
        # Ties resolve to the greatest row, so the earliest fetch of identical quotes is kept.
        live_df = normalize_live_quotes(
            snapshot.live, f"{as_of_sql} - fetched_at AS known_for"
        )
        return live_df.unionByName(
            normalize_history_quotes(snapshot.history), allowMissingColumns=True
        )

    trends = compute_served_trends(
        get_working_set(bronze.known_at(as_of), as_of, rules, read_quotes_with_age),
        as_of,
        rules,
    )
    return rules.in_local_time(trends.rows()).selectExpr(
        *schemas.GOLD.names,
        f"IF(known_for IS NULL, '{HISTORICAL}', '{LIVE}') AS data_source",
        f"{as_of_sql} - known_for AS first_fetched_at",
    )


def build_full_history(bronze: Bronze, rules: GoldRules = DEFAULT_RULES) -> DataFrame:
    """Compute the gold columns for every silver row."""
    return to_gold_table(
        with_trend(Series.of(bronze.quotes(), silver.PREFERENCE), rules), rules
    )


def get_served_quotes(
    bronze: Bronze, clock: datetime, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Return the gold rows without trend columns, which avoids reading older history."""
    recent_quotes = silver.deduplicate_quotes(
        bronze.quotes(start=rules.served_from(clock))
    )
    return rules.in_local_time(recent_quotes).drop("data_source")


def latest_quotes(
    bronze: Bronze, clock: datetime, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Return each asset's latest :func:`get_served_quotes` row without deduplicating the rest."""
    recent_quotes = bronze.quotes(start=rules.served_from(clock))
    latest_df = deduplicate(
        recent_quotes, ["coin_id"], ["observed_at", *silver.PREFERENCE]
    )
    return rules.in_local_time(latest_df).drop("data_source")


def latest_trends(
    bronze: Bronze, clock: datetime, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Return each asset's latest :func:`price_trends` row, using only that row's trailing window."""
    lookback = Lookback(lit(False), rules.preceding_rows + 1)
    warmup_df = _read_warmup_rows(
        bronze, rules.served_from(clock), as_utc(clock), lookback.instants
    )
    tail_series = Series.of(
        warmup_df.union(bronze.quotes(clock)), silver.PREFERENCE, warm_up=lookback
    )
    trends = to_gold_table(compute_served_trends(tail_series, clock, rules), rules)
    return deduplicate(trends, ["coin_id"], ["observed_at"])
