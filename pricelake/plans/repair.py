"""Fill gaps in stored price series from a new backfill, without modifying existing rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, greatest, lag, sequence

from pricelake.functions.times import DAY, HOUR, elapsed, period_number
from pricelake.ingest import ranges
from pricelake.lake import Lake
from pricelake.layers.bronze import filter_by_assets
from pricelake.monitoring.coverage import find_series_gaps
from pricelake.operators.series import Series
from pricelake.plans.ingestion import validate_responses
from pricelake.sources.scratch import materialize

_GAP_KEY = ["coin_id", "gap_start", "gap_end"]


def repair_gaps(
    lake: Lake,
    responses_df: DataFrame,
    tracked_df: DataFrame,
    gap_threshold: timedelta = 25 * HOUR,
) -> DataFrame:
    """Append the fetched points that fall within gaps, and report each gap's repair status.

    A point is added only if its price is positive and bronze has no row, valid or invalid, for
    that asset and timestamp. This makes the job idempotent.
    """
    bronze = lake.bronze()
    gaps_df = materialize(find_series_gaps(bronze.quotes(), gap_threshold))
    validated_df, _ = validate_responses(
        ranges.judge(filter_by_assets(responses_df, tracked_df)), lake.rejected_ranges
    )
    # Any existing bronze row within a gap must be invalid, so only those keys can collide.
    existing_keys_df = bronze.unsound_rows().selectExpr(
        "coin_id", "observed_at AS timestamp_utc"
    )
    candidates_df = _join_to_gaps(
        ranges.history_rows(validated_df).filter("price_usd > 0"), gaps_df
    )
    added_df = materialize(
        candidates_df.join(existing_keys_df, list(ranges.KEY), "left_anti")
    )
    if not added_df.isEmpty():
        lake.history.append(added_df)

    outcome_expr = f"""CASE WHEN points IS NULL THEN 'open'
                       WHEN hole_hours <= {gap_threshold / HOUR} THEN 'closed' ELSE 'narrowed' END"""
    return gaps_df.join(_remaining_gaps(added_df), _GAP_KEY, "left").selectExpr(
        *_GAP_KEY,
        "coalesce(points, 0) AS added_points",
        "coalesce(hole_hours, gap_hours) AS longest_hole_hours",
        f"{outcome_expr} AS outcome",
    )


def _join_to_gaps(points_df: DataFrame, gaps_df: DataFrame) -> DataFrame:
    """Join each point to its enclosing gap. Adding day to the join key reduces per-asset skew."""
    gap_days = sequence(period_number("gap_start", DAY), period_number("gap_end", DAY))
    return (
        points_df.withColumn("day", period_number("timestamp_utc", DAY))
        .join(
            gaps_df.select(*_GAP_KEY, explode(gap_days).alias("day")),
            ["coin_id", "day"],
        )
        .filter("gap_start < timestamp_utc AND timestamp_utc < gap_end")
    )


def _remaining_gaps(added_df: DataFrame) -> DataFrame:
    def add_interval_hours(df: DataFrame, window: WindowSpec) -> DataFrame:
        previous_ts = greatest(lag("timestamp_utc").over(window), "gap_start")
        return df.withColumn("step", elapsed(previous_ts, "timestamp_utc", HOUR))

    def aggregate_by_gap(df: DataFrame) -> DataFrame:
        max_gap_hours = greatest(
            F.max("step"), elapsed(F.max("timestamp_utc"), "gap_end", HOUR)
        )
        return df.groupBy(_GAP_KEY).agg(
            count("*").alias("points"), max_gap_hours.alias("hole_hours")
        )

    series = Series.of(
        added_df.select(*_GAP_KEY, "timestamp_utc"), ["gap_start"], time="timestamp_utc"
    )
    return series.trailing(1, add_interval_hours).summarize(aggregate_by_gap)
