"""Sessionize the live feed by asset. Gaps between sessions indicate outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from pricelake import schemas
from pricelake.functions.times import interval_literal, period_start
from pricelake.lake import Lake
from pricelake.sources.versioned_table import VersionedTable
from pricelake.streaming import runner

SESSIONS_SCHEMA = schemas.schema(
    coin_id=schemas.TEXT,
    first_fetched_at=schemas.TIME,
    last_fetched_at=schemas.TIME,
    row_count=schemas.LONG,
)
SESSION_GAP = timedelta(minutes=90)


def sessions_table(lake: Lake) -> VersionedTable:
    """Return the table of all sessions, including open ones, partitioned by end time."""
    return lake.table_by_time(
        "monitoring/feed_sessions", SESSIONS_SCHEMA, ("coin_id", "last_fetched_at")
    )


def merge_sessions(
    existing_df: DataFrame, live_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge the rows of ``live_df`` into ``existing_df``, combining any sessions they bridge.

    Rows in the same tumbling window of length ``gap`` always share a session, so they are
    pre-aggregated. This leaves at most one span per asset and window, regardless of row count.
    """

    def aggregate_spans(spans_df: DataFrame, group_col: str) -> DataFrame:
        return (
            spans_df.groupBy("coin_id", group_col)
            .agg(
                expr("min(first_fetched_at) AS first_fetched_at"),
                expr("max(last_fetched_at) AS last_fetched_at"),
                expr("sum(row_count) AS row_count"),
            )
            .drop(group_col)
        )

    events_df = live_df.withColumn(
        "period", period_start("fetched_at", gap)
    ).selectExpr(
        "coin_id",
        "period",
        "fetched_at AS first_fetched_at",
        "fetched_at AS last_fetched_at",
        "1L AS row_count",
    )
    spans_df = existing_df.unionByName(aggregate_spans(events_df, "period"))

    asset_window = Window.partitionBy("coin_id").orderBy("first_fetched_at")
    max_prior_end = F.max("last_fetched_at").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "after_pause", col("first_fetched_at") > max_prior_end + interval_literal(gap)
    )
    return aggregate_spans(
        flagged_df.withColumn("session", count_if("after_pause").over(asset_window)),
        "session",
    )


def maintain_sessions(
    lake: Lake,
    live_df: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update :func:`sessions_table`, pruning partitions too old for a batch to affect.

    Replaying a batch would inflate the counts, so each batch ID is committed with the table. The
    checkpoint is stored in the table's directory because the two are only valid together.
    """
    table = sessions_table(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = table.current()
        if batch_id <= snapshot.notes.get("batch_id", -1):
            return
        cutoff = (F.min("fetched_at") - interval_literal(gap)).alias("last_fetched_at")
        (first_partition,) = table.parts_of(batch_df.select(cutoff))
        partitions = {
            first_partition,
            *(
                partition
                for partition in snapshot.folders
                if partition > first_partition
            ),
        }
        table.replace_parts(
            partitions,
            merge_sessions(table.read(partitions), batch_df, gap),
            batch_id=batch_id,
        )

    events_df = live_df.select("coin_id", "fetched_at")
    return runner.start(events_df, process_batch, f"{table.path}/_checkpoint", every)
