"""Streaming ingestion into the bronze and silver layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.ingest import ranges
from pricelake.lake import Lake
from pricelake.layers import silver
from pricelake.layers.bronze import filter_by_assets
from pricelake.plans import ingestion
from pricelake.streaming import runner


def ingest_snapshots(
    lake: Lake,
    response_stream: DataFrame,
    read_tracked_assets: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Append each snapshot response to the live table exactly once, even if duplicated or late.

    Tracked assets are reloaded for every micro-batch, so the list can change while the stream runs.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingestion.ingest_snapshots(lake, batch_df, read_tracked_assets())

    return runner.start(
        response_stream, process_batch, lake.checkpoint("snapshots"), every
    )


def backfill(
    lake: Lake,
    response_stream: DataFrame,
    read_tracked_assets: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert backfill responses into the history table as they arrive.

    Each row records its source response, so a higher-priority response can supersede it at any
    time. Micro-batches only append; rows are deduplicated on read until the table is compacted.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        tracked_responses_df = filter_by_assets(batch_df, read_tracked_assets())
        validated_df, _ = ingestion.validate_responses(
            ranges.judge(tracked_responses_df), lake.rejected_ranges
        )
        lake.history.append(ranges.history_rows(validated_df))

    return runner.start(
        response_stream, process_batch, lake.checkpoint("ranges"), every
    )


def maintain_silver(
    lake: Lake, quote_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert bronze quotes into silver, keeping the highest-priority row even if it arrives late."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lake.silver.append(silver.deduplicate_quotes(batch_df))

    return runner.start(quote_stream, process_batch, lake.checkpoint("silver"), every)
