"""Plan a backfill's API requests as a table for the collector to process."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelake.functions.times import DAY, EPOCH, SECOND, as_utc
from pricelake.ingest import ranges, responses

# Start and end of each chunk in days before the reference time, newest first. The provider
# downsamples longer ranges, so a year is requested in chunks.
DEFAULT_BACKFILL_CHUNKS = ((90, 0), (180, 90), (270, 180), (365, 270))


def plan_requests(
    assets_df: DataFrame,
    reference_time: datetime,
    chunks: Sequence[tuple[int, int]] = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Return one request per asset and chunk, with its bounds in epoch seconds."""

    def to_epoch_seconds(days_back: int) -> int:
        return (as_utc(reference_time) - days_back * DAY - EPOCH) // SECOND

    bounds_sql = ", ".join(
        f"{index}, {to_epoch_seconds(start)}L, {to_epoch_seconds(end)}L"
        for index, (start, end) in enumerate(chunks)
    )
    return assets_df.selectExpr(
        "coin_id", f"stack({len(chunks)}, {bounds_sql}) AS (chunk_idx, start_s, end_s)"
    )


def get_pending_requests(plan_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return planned requests lacking an accepted response, with attempt count and last status."""
    attempts_df = (
        ranges.judge(responses_df)
        .groupBy("coin_id", "chunk_idx")
        .agg(
            expr(f"bool_or({responses.IS_ACCEPTED}) AS is_done"),
            expr("count(*) AS attempts"),
            expr("max_by(status, payload_id) AS last_status"),
        )
    )
    return (
        plan_df.join(attempts_df, ["coin_id", "chunk_idx"], "left")
        .filter("is_done IS NOT TRUE")
        .selectExpr(
            *plan_df.columns, "coalesce(attempts, 0) AS attempts", "last_status"
        )
    )
