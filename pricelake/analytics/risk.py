"""Per-asset risk metrics: volatility, maximum drawdown and beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    stddev_samp,
    struct,
    unix_date,
)

from pricelake.functions.times import epoch_micros
from pricelake.layers.gold import FLOAT_TOLERANCE
from pricelake.operators.series import RunningAggregate, Series

DAYS_PER_YEAR = 365


def compute_rolling_volatility(returns: DataFrame) -> DataFrame:
    """Add the annualised standard deviation of daily returns over a trailing 30-day window."""
    window_30d = (
        Window.partitionBy("coin_id")
        .orderBy(unix_date("quote_date"))
        .rangeBetween(-29, 0)
    )
    return returns.withColumns(
        {
            "returns_30d": count("*").over(window_30d),
            "volatility": stddev_samp("log_return").over(window_30d)
            * DAYS_PER_YEAR**0.5,
        }
    ).withColumn(
        "volatility", expr(f"IF(volatility < {FLOAT_TOLERANCE}, 0D, volatility)")
    )


def max_drawdown(prices: Series) -> DataFrame:
    """Compute each asset's maximum drawdown and when the price recovered to the prior peak.

    The series is split into episodes, each from one quote at the running peak to the next. The
    quote that ends an episode is its recovery, so one pass finds both trough and recovery.

    A pegged or rising asset has nearly as many episodes as quotes, so each slice of a skewed asset
    is pre-aggregated to its worst episode and its first recovery.
    """
    negated_time = (-epoch_micros("observed_at")).alias("earliness")
    peaks = prices.running(
        peak=RunningAggregate(
            F.max, struct("price", negated_time, "observed_at"), exclusive=True
        ),
        episode=RunningAggregate(F.max, struct("price", "observed_at"), exclusive=True),
    )
    # An asset's first quote has no prior peak and forms an episode with zero drawdown.
    trough = """min(struct(
        coalesce(price / peak.price, 1D) AS share_of_peak,
        observed_at AS trough_at,
        price AS trough_price,
        coalesce(peak.observed_at, observed_at) AS peak_at,
        coalesce(peak.price, price) AS peak_price)) AS trough"""
    recovery = "min(IF(price >= peak.price, observed_at, NULL)) AS recovered_at"

    def find_worst_episode(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        by_episode = df.groupBy(*partition_cols, "episode.observed_at")
        episodes = by_episode.agg(expr(trough), expr(recovery))
        return episodes.groupBy(*partition_cols).agg(
            expr("min(struct(trough, recovered_at)) AS worst"),
            expr("min(recovered_at) AS first_recovery"),
        )

    def merge_slices(slices: DataFrame) -> DataFrame:
        desc_window = Window.partitionBy("coin_id").orderBy(desc("trough.trough_at"))
        later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        # A drawdown that extends past its slice ends at the first recovery in any later slice.
        recovered_at = (
            "coalesce(recovered_at, IF(trough.share_of_peak < 1, next_recovery, NULL))"
        )
        return (
            slices.select("coin_id", "worst.*", "first_recovery")
            .withColumn(
                "next_recovery", F.min("first_recovery").over(later_slices_window)
            )
            .groupBy("coin_id")
            .agg(
                expr(f"min(struct(trough, {recovered_at} AS recovered_at)) AS worst"),
                expr("min(first_recovery) AS first_recovery"),
            )
        )

    return peaks.summarize_parts(find_worst_episode, merge_slices).selectExpr(
        "coin_id",
        "worst.trough.peak_at",
        "worst.trough.peak_price",
        "worst.trough.trough_at",
        "worst.trough.trough_price",
        "100 * (1 - worst.trough.share_of_peak) AS drawdown_pct",
        "worst.recovered_at",
    )


def compute_beta(
    returns: DataFrame, benchmark_id: str, min_days: int = 30
) -> DataFrame:
    """Compute the beta and correlation of each asset's daily returns against ``benchmark_id``."""
    benchmark_returns = returns.filter(col("coin_id") == benchmark_id).selectExpr(
        "quote_date", "log_return AS leader_return"
    )
    # Safe to broadcast: the benchmark has one row per calendar day, regardless of data volume.
    moments = (
        returns.join(broadcast(benchmark_returns), "quote_date")
        .groupBy("coin_id")
        .agg(
            expr("count(*) AS paired_days"),
            expr("covar_pop(log_return, leader_return) AS covariance"),
            expr(f"{_variance('log_return')} AS own_variance"),
            expr(f"{_variance('leader_return')} AS leader_variance"),
        )
    )
    return moments.filter(f"paired_days >= {min_days}").selectExpr(
        "coin_id",
        "paired_days",
        "try_divide(covariance, leader_variance) AS beta",
        "try_divide(covariance, sqrt(own_variance * leader_variance)) AS correlation",
    )


def _variance(column: str) -> str:
    """Build SQL for the population variance, forced to exactly 0 for a constant column.

    Merging partial aggregates can otherwise leave a small floating-point error.
    """
    return f"IF(min({column}) = max({column}), 0D, var_pop({column}))"
