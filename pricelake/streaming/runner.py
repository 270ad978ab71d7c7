"""Shared runner for the lake's streaming queries.

Arbitrarily late quotes can still change a result, so no watermark could safely evict Spark's
streaming state. State is stored in the lake's tables instead: each micro-batch reads only the
partitions it needs and appends its changes. Spark may replay the last micro-batch after a
restart, so every job is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.sources import scratch


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval, such as ``"1 hour"``. If it is omitted, the query processes
    all available data and stops.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch_in_scope).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", checkpoint_location).start()
