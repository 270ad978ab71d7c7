"""End-to-end lake pipelines: the initial build and the recurring scheduled cycle."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from pricelake import schemas
from pricelake.lake import Lake
from pricelake.layers import silver
from pricelake.layers.bronze import HISTORICAL, LIVE
from pricelake.plans import ingestion
from pricelake.plans.incremental import update_gold
from pricelake.plans.refresh import RefreshReport
from pricelake.streaming import ingestion as streaming_ingestion


def run_cycle(
    lake: Lake, clock: datetime, gate: bool = True, publish: bool = True
) -> RefreshReport:
    """Ingest the snapshots that landed since the last cycle, then refresh and validate gold.

    Registering the silver view triggers a file listing of bronze. The view picks up new data
    automatically, so disable ``publish`` if the session already has it or ends after this cycle.
    """
    snapshot_stream = lake.landed_snapshots.stream()
    tracked_df = lake.tracked()
    streaming_ingestion.ingest_snapshots(
        lake, snapshot_stream, lambda: tracked_df
    ).awaitTermination()
    if publish:
        lake.publish_silver()
    return refresh_incrementally(lake, clock, gate)


def refresh_incrementally(
    lake: Lake, clock: datetime, gate: bool = True
) -> RefreshReport:
    """Refresh and validate gold, listing and reading only the hourly partitions with new data."""
    return update_gold(lake, lake.bronze, clock, gate)


def build_lake(lake: Lake, clock: datetime, gate: bool = True) -> RefreshReport:
    """Build the history table from the landed backfill responses, then run the first cycle."""
    ingestion.backfill(lake, lake.landed_ranges.read(), lake.tracked())
    return run_cycle(lake, clock, gate)


def summarize_lake(lake: Lake) -> DataFrame:
    """Return the latest gold row for each asset, with its row counts by layer and source."""
    value_columns = [name for name in schemas.GOLD.names if name not in silver.KEY]
    gold_summary_df = (
        lake.gold.read()
        .groupBy("coin_id")
        .agg(
            F.max(struct("observed_at", *value_columns)).alias("newest"),
            expr("count(*) gold_rows"),
        )
        .select("coin_id", "newest.*", "gold_rows")
    )
    source_counts_df = (
        silver.deduplicate_quotes(lake.bronze().quotes())
        .groupBy("coin_id")
        .agg(
            expr(f"count_if(data_source = '{LIVE}') AS live_rows"),
            expr(f"count_if(data_source = '{HISTORICAL}') AS history_rows"),
        )
    )
    count_columns = ("gold_rows", "live_rows", "history_rows")
    return gold_summary_df.join(source_counts_df, "coin_id").select(
        *schemas.GOLD.names, *count_columns
    )
