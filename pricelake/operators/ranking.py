"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from pricelake.sources.scratch import materialize

BLOCK_COL = "_block"
_SERIAL_COL = "_serial"


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` into evenly sized blocks, numbered in sort order.

    The result is materialized because recomputing the shuffle could change the block boundaries.
    """
    position_cols = {
        BLOCK_COL: spark_partition_id(),
        _SERIAL_COL: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers in the given order, starting at 1."""
    blocks = sort_into_blocks(df, order_by)
    block_stats = (
        blocks.groupBy(BLOCK_COL).agg(F.min(_SERIAL_COL), count("*")).collect()
    )

    offsets = [0] * (1 + max((block for block, _, _ in block_stats), default=0))
    next_number = 1
    for block, first_serial, size in sorted(block_stats):
        offsets[block] = next_number - first_serial
        next_number += size
    offset = get(
        split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), BLOCK_COL
    )
    return blocks.withColumn(output_col, offset + col(_SERIAL_COL)).drop(
        BLOCK_COL, _SERIAL_COL
    )
