"""Exponential smoothing, a recurrence that no built-in window function expresses.

Each step is a linear map, ``level = coefficient * previous_level + offset``. Linear maps compose,
so each slice of a heavy asset reduces to a single step, and slices can be smoothed in parallel.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    min_by,
    row_number,
    when,
)

from pricelake.operators.series import Series
from pricelake.operators.slicing import ASSET, SLICE


def exponential_average(
    series: Series, value_col: str, alpha: float, output_col: str
) -> Series:
    """Add ``output_col``, the exponential moving average of ``value_col``.

    The average is seeded with the first value and uses smoothing factor ``alpha``.
    ``value_col`` must not contain nulls.
    """
    decay = 1.0 - alpha

    def compute_initial_levels(sliced_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(ASSET, SLICE).orderBy(desc(series.time))
        weighted = (
            F.pow(decay, row_number().over(newest_first) - 1) * alpha * col(value_col)
        )
        steps = (
            sliced_df.withColumn("faded", weighted)
            .groupBy(ASSET, SLICE)
            .agg(
                F.pow(decay, count("*")).alias("keep"),
                F.sum("faded").alias("add"),
                min_by(value_col, series.time).alias("opening"),
            )
            .withColumn(
                "next", lead(SLICE).over(Window.partitionBy(ASSET).orderBy(SLICE))
            )
        )
        initial = expr("keep * opening + add")
        levels = _apply_linear_recurrence(
            steps, [ASSET], SLICE, initial, col("keep"), col("add"), value_col
        )
        return levels.filter("next IS NOT NULL").select(
            ASSET, col("next").alias(SLICE), value_col
        )

    def smooth(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        value = col(value_col)
        return _apply_linear_recurrence(
            df,
            partition_cols,
            series.time,
            value,
            lit(decay),
            value * alpha,
            output_col,
        )

    return series.with_context(smooth, compute_initial_levels)


def _apply_linear_recurrence(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    initial: Column,
    coefficient: Column,
    offset: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` as ``coefficient * previous + offset``.

    The first row of each partition is set to ``initial``.
    """
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(order_col)) == 1
    )
    steps = df.withColumns(
        {
            "_keep": when(is_first, 0.0).otherwise(coefficient),
            output_col: when(is_first, initial).otherwise(offset),
        }
    ).sortWithinPartitions(*partition_cols, order_col)

    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = 0.0
        for batch in filter(len, batches):
            coeffs, values = (
                batch[column].to_numpy().copy() for column in ("_keep", output_col)
            )
            if coeffs[0]:
                values[0] += coeffs[0] * level
            stride = 1
            while stride < len(values):
                # Skip zero coefficients so that infinite values cannot propagate across assets.
                active = coeffs[stride:].nonzero()[0]
                values[active + stride] += coeffs[active + stride] * values[active]
                coeffs[active + stride] *= coeffs[active]
                stride *= 2
            level = values[-1]
            field_index = batch.schema.get_field_index(output_col)
            yield batch.set_column(
                field_index, batch.field(field_index), pa.array(values)
            )

    return steps.mapInArrow(prefix_scan, steps.schema).drop("_keep")
