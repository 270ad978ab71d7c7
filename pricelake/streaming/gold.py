"""Incrementally update the gold layer from the live stream."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.lake import Lake
from pricelake.layers.bronze import Bronze
from pricelake.plans.incremental import update_gold, was_gold_superseded
from pricelake.streaming import runner


def maintain_gold(
    lake: Lake,
    live_stream: DataFrame,
    read_bronze: Callable[[], Bronze],
    clock: Callable[[], datetime],
    gate: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into gold and record data quality results in the lake's check log.

    ``live_stream`` must read the same live table as ``read_bronze``, whose history must be either
    the lake's own history table or static. Gold never reflects a partially processed backlog: the
    first batch, and the first after another job has written gold, use all of bronze, and every
    batch includes everything appended to the lake so far.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        full_refresh = batch_id == 0 or was_gold_superseded(lake)
        update_gold(lake, read_bronze, clock(), gate, batch_df, full_refresh)

    input_stream = live_stream.drop("total_volume", "fetched_at")
    return runner.start(input_stream, process_batch, lake.checkpoint("gold"), every)
