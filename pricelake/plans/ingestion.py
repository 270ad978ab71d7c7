"""Ingestion jobs for the bronze layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.times import hour_partition_columns
from pricelake.ingest import ranges, responses, snapshots
from pricelake.lake import Lake
from pricelake.layers.bronze import filter_by_assets
from pricelake.sources import scratch
from pricelake.sources.append_table import AppendTable
from pricelake.sources.history_files import read_history_files
from pricelake.sources.live_files import read_live_files
from pricelake.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


class RejectedResponsesError(Exception):
    """Raised when responses fail validation in strict mode."""


def ingest_snapshots(
    lake: Lake, responses_df: DataFrame, tracked_df: DataFrame, strict: bool = False
) -> dict[str, int]:
    """Append the quotes from new snapshot responses to the live table.

    Rejected responses are quarantined. If ``strict`` is set, they also fail the run before any
    quotes are appended. Returns response counts by outcome.
    """
    with scratch.scope():
        parsed_df = responses.drop_accepted_bodies(
            snapshots.judge(responses_df), snapshots.MAY_OVERFLOW
        )
        validated_df = snapshots.reject_overflows(
            scratch.materialize(parsed_df), tracked_df
        )
        outcome_counts = _quarantine_rejected(
            validated_df, lake.rejected_snapshots, strict
        )
        lake.live.append_new(snapshots.live_rows(validated_df, tracked_df))
    return outcome_counts


def backfill(
    lake: Lake, responses_df: DataFrame, tracked_df: DataFrame, strict: bool = False
) -> dict[str, int]:
    """Replace the history of every tracked asset that has a price in the responses.

    Assets whose requests all failed or returned no data keep their existing history. Rejected
    responses are handled and counted as in :func:`ingest_snapshots`.
    """
    with scratch.scope():
        tracked_responses_df = filter_by_assets(responses_df, tracked_df)
        validated_df, outcome_counts = validate_responses(
            ranges.judge(tracked_responses_df), lake.rejected_ranges, strict
        )
        refreshed_assets_df = (
            validated_df.where("size(prices) > 0").select("coin_id").distinct()
        )
        replace_assets(
            lake.history, refreshed_assets_df, ranges.history_rows(validated_df)
        )
    return outcome_counts


def import_live(lake: Lake, live_df: DataFrame) -> None:
    """Import externally collected live rows, partitioned by fetch hour.

    These rows have no response id, so reimporting writes duplicates; silver deduplicates them.
    """
    lake.live.append(live_df.withColumns(hour_partition_columns("fetched_at")))


def import_live_files(lake: Lake, root: str) -> None:
    """Import each file in the non-Hive-style hourly folders under ``root`` exactly once.

    Each file is treated as one response, so a rerun adds only new files.
    """
    live_df = read_live_files(lake.spark, root)
    lake.live.append_new(live_df.withColumns(hour_partition_columns("fetched_at")))


def import_history(lake: Lake, history_df: DataFrame) -> None:
    """Import history rows, overwriting the existing history of the assets they cover."""
    replace_assets(lake.history, history_df.select("coin_id").distinct(), history_df)


def import_history_files(lake: Lake, folder: str) -> None:
    """Import a folder of pandas-written history files with inconsistent column types."""
    with scratch.scope():
        import_history(
            lake, scratch.materialize(read_history_files(lake.spark, folder))
        )


def replace_assets(
    table: VersionedTable, assets_df: DataFrame, replacement_df: DataFrame
) -> None:
    """Atomically replace all stored rows for the assets in ``assets_df`` with ``replacement_df``."""
    current_version = table.current()
    if not current_version.folders:
        table.replace(replacement_df, **current_version.notes)
        return
    partitions = table.parts_of(assets_df)
    unchanged_df = table.read(partitions).join(assets_df, "coin_id", "left_anti")
    table.replace_parts(
        partitions, unchanged_df.unionByName(replacement_df, allowMissingColumns=True)
    )


def validate_responses(
    parsed_df: DataFrame, quarantine: AppendTable, strict: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the responses so they are parsed only once, and quarantine the rejected ones.

    Returns the parsed responses and their counts by outcome.
    """
    parsed_df = scratch.materialize(responses.drop_accepted_bodies(parsed_df))
    return parsed_df, _quarantine_rejected(parsed_df, quarantine, strict)


def _quarantine_rejected(
    validated_df: DataFrame, quarantine: AppendTable, strict: bool
) -> dict[str, int]:
    outcome_counts = dict(validated_df.groupBy("outcome").agg(F.count("*")).collect())
    rejected_counts = {
        outcome: count
        for outcome, count in outcome_counts.items()
        if outcome != "accepted"
    }
    if rejected_counts:
        log.warning(
            "Rejected responses %s are kept in %s", rejected_counts, quarantine.path
        )
        quarantine.append_new(responses.filter_rejected(validated_df))
        if strict:
            raise RejectedResponsesError(rejected_counts)
    return outcome_counts
