"""Archive the bronze rows that gold no longer needs, so that refreshes scan less data.

Each table's retained and cold rows are written to new directories, and one small file then commits
the table and its archive atomically. An interrupted run therefore never duplicates or loses rows.
Nothing is deleted: the old directories are reported with the other superseded ones.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, spark_partition_id

from pricelake.functions.times import from_epoch, timestamp_literal
from pricelake.lake import Lake
from pricelake.layers import silver
from pricelake.layers.bronze import Bronze
from pricelake.operators.series import filter_latest_timestamps
from pricelake.sources import scratch
from pricelake.sources.parquet import read_folders


def archive_cold_rows(lake: Lake, as_of: datetime) -> DataFrame:
    """Archive bronze rows that gold does not need from ``as_of`` on; return row counts per asset.

    Each asset retains its served rows plus the lookback timestamps that feed its moving average,
    the earliest of which is its ``keep_from``. Older rows are archived unchanged, including
    duplicates; rows with a null timestamp are retained. Run this only while nothing else writes to
    or streams from the lake. Streams reprocess the retained live rows when they resume.
    """
    cutoff = lake.rules.served_from(as_of)
    bronze = lake.bronze()
    bounds = scratch.materialize(
        _lookback_starts(bronze, cutoff, lake.rules.preceding_rows)
    )
    keep_from = coalesce("keep_from", timestamp_literal(cutoff))

    def split_by_retention(df: DataFrame, time: Column) -> tuple[DataFrame, DataFrame]:
        joined = df.join(bounds, "coin_id", "left")
        is_cold = (time < keep_from).eqNullSafe(True)
        return joined.filter(~is_cold).drop("keep_from"), joined.filter(is_cold).drop(
            "keep_from"
        )

    retained_df, cold_df = split_by_retention(bronze.history, col("timestamp_utc"))
    if not cold_df.isEmpty():
        archive_path = f"bronze/history_archive/{scratch.unique_name('run')}"
        cold_df.write.parquet(f"{lake.root}/{archive_path}")
        lake.history.replace(
            retained_df, archive=[*_history_archive_paths(lake), archive_path]
        )

    retained_df, cold_df = split_by_retention(bronze.live, from_epoch("timestamp_s"))
    if not cold_df.isEmpty():
        lake.live.archive(retained_df, cold_df)
    lake.publish_silver()

    counts_df = _row_counts(lake).join(bounds, "coin_id", "left")
    return counts_df.select(
        "coin_id", keep_from.alias("keep_from"), *counts_df.columns[1:-1]
    )


def read_archived_bronze(lake: Lake) -> Bronze:
    """Read the archived rows of both bronze tables, with all their columns."""
    paths = [f"{lake.root}/{path}" for path in _history_archive_paths(lake)]
    return Bronze(
        lake.live.read_archive(), read_folders(lake.spark, paths, lake.history.schema)
    )


def read_full_bronze(lake: Lake) -> Bronze:
    """Read the union of retained and archived rows, for jobs that need the full history."""
    retained = lake.bronze()
    archived = read_archived_bronze(lake)
    return Bronze(
        retained.live.unionByName(archived.live),
        retained.history.unionByName(archived.history),
    )


def _history_archive_paths(lake: Lake) -> list[str]:
    return lake.history.current().notes.get("archive", [])


def _lookback_starts(bronze: Bronze, cutoff: datetime, n: int) -> DataFrame:
    """Return the earliest of each asset's last ``n`` distinct timestamps before ``cutoff``."""
    # Reduce per input partition first so that a timestamp's duplicates never all go to one task.
    older_df = bronze.quotes(end=cutoff).select(
        *silver.KEY, spark_partition_id().alias("task")
    )
    candidates_df = (
        filter_latest_timestamps(older_df, "observed_at", n, "task")
        .drop("task")
        .distinct()
    )
    latest_df = filter_latest_timestamps(candidates_df, "observed_at", n)
    return latest_df.groupBy("coin_id").agg(F.min("observed_at").alias("keep_from"))


def _row_counts(lake: Lake) -> DataFrame:
    retained = lake.bronze()
    archived = read_archived_bronze(lake)
    tables = {
        "kept_live": retained.live,
        "kept_history": retained.history,
        "archived_live": archived.live,
        "archived_history": archived.history,
    }
    tagged_dfs = (
        df.select("coin_id", lit(name).alias("place")) for name, df in tables.items()
    )
    counts = (count_if(col("place") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy("coin_id").agg(*counts)
