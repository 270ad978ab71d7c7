"""Detect heavy (skewed) assets that are too large for one task and plan their time slices.

The heavy assets, the slice boundaries and the task count for all other assets are estimated from
a sample, as in Spark's range partitioning. The plan only affects partitioning: every row is
processed, and any plan gives the same result.
"""

import math
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pricelake.functions.times import EPOCH, MICROSECOND, epoch_micros

HEAVY_ROWS_SETTING = "spark.pricelake.heavyAssetRows"
DEFAULT_HEAVY_ROWS = 100_000

# The plan has a fixed size but covers any number of assets and rows. Assets are identified by hash
# bucket, and each range between two boundaries is subdivided into slices based on the row count.
ASSET_BUCKETS = 1 << 16
QUANTILES = 16_384

ASSET = "coin_id"
SLICE = "_slice"

_BUCKET = f"pmod(xxhash64({ASSET}), {ASSET_BUCKETS})"
_SAMPLED_ROWS_OF_A_HEAVY_ASSET = 100
_SAMPLED_ROWS_PER_SLICE = 20
_SLICES_PER_TASK = 4
# Target task size for unsliced assets, measured in slices: four times the heavy asset threshold.
_SLICES_PER_TASK_OF_WHOLE_ASSETS = 20


def in_buckets(buckets: Collection[int]) -> Column:
    """Return a predicate for rows whose asset hashes to one of ``buckets``."""
    return expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")


@dataclass(frozen=True)
class Slicing:
    """A plan that splits the assets in ``buckets`` evenly by time across ``tasks`` partitions.

    ``cuts`` are the range boundaries in epoch microseconds. Each range is divided into ``parts``
    slices of equal duration. ``crowded`` lists the hot timestamps, whose duplicates alone exceed
    the target size of a range.
    """

    buckets: tuple[int, ...]
    cuts: tuple[int, ...]
    parts: int
    crowded: tuple[int, ...]
    tasks: int

    def label(self, df: DataFrame, time: str) -> DataFrame:
        """Add a slice id that increases with time, finding each row's range by binary search."""
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        bounds = f"CAST(split('{','.join(_format_timestamps(self.cuts))}', ',') AS ARRAY<TIMESTAMP_NTZ>)"
        start = f"get({bounds}, passed - 1)"
        end = f"get({bounds}, passed)"
        elapsed, span = (
            f"timestampdiff(MICROSECOND, {start}, {until})" for until in (time, end)
        )
        part = f"IF({self.parts} = 1, 0, coalesce(floor({elapsed} / {span} * {self.parts}), 0))"
        slice_expr = f"""aggregate(array({steps}), 0,
            (passed, step) ->
                IF(try_element_at({bounds}, passed + step) <= {time}, passed + step, passed),
            passed -> passed * {self.parts}L + {part})"""
        return df.withColumn(SLICE, expr(slice_expr))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by asset and slice; no shuffle is needed if already partitioned that way.

        The partition count is fixed because one asset's rows compress so well that adaptive query
        execution (AQE) would coalesce its slices again.
        """
        return df.repartition(self.tasks, ASSET, SLICE)

    def is_crowded(self, time: str) -> Column:
        literals = ", ".join(
            f"TIMESTAMP_NTZ'{ts}'" for ts in _format_timestamps(self.crowded)
        )
        return expr(f"({time} IN ({literals})) IS TRUE")

    def repeated_after(self, delay: timedelta) -> "Slicing":
        """Return a plan that stays balanced when every row is duplicated ``delay`` later."""
        shifted_bounds = {bound + delay // MICROSECOND for bound in self.cuts}
        return replace(self, cuts=tuple(sorted(shifted_bounds.union(self.cuts))))


def detect_skewed_assets(df: DataFrame, wanted: Column) -> tuple[dict[int, int], int]:
    """Estimate slice counts for each hash bucket of heavy assets and for all other assets combined.

    A heavy asset has more than about ``spark.pricelake.heavyAssetRows`` rows. A bucket's slice
    count covers only the ``wanted`` rows of its heavy assets. An ordinary asset that hashes to the
    same bucket is sliced along with them, which is harmless.
    """
    is_heavy = f"sampled >= {_SAMPLED_ROWS_OF_A_HEAVY_ASSET}"
    bucket_counts = (
        _sample(df.select(ASSET, wanted.alias("is_wanted")))
        .groupBy(ASSET)
        .agg(expr("count(*) AS sampled"), expr("count_if(is_wanted) AS wanted"))
        .groupBy(expr(f"IF({is_heavy}, {_BUCKET}, NULL)"))
        .agg(expr(f"sum(IF({is_heavy}, wanted, sampled))"))
    )
    heavy_slices = {
        bucket: n // _SAMPLED_ROWS_PER_SLICE for bucket, n in bucket_counts.collect()
    }
    ordinary_slices = heavy_slices.pop(None, 0)
    return heavy_slices, ordinary_slices


def repartition_by_asset(df: DataFrame, num_slices: int) -> DataFrame:
    """Repartition by asset into partitions of bounded size, given the input size in slices.

    A task buffers its rows once per window ordering. ``spark.sql.shuffle.partitions`` does not
    scale with the input, and AQE only coalesces partitions, by compressed size. These defaults are
    therefore used only while one wave of tasks is enough; larger inputs add whole waves.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wave_size = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    num_waves = math.ceil(num_slices / (wave_size * _SLICES_PER_TASK_OF_WHOLE_ASSETS))
    return (
        df.repartition(num_waves * wave_size, ASSET)
        if num_waves > 1
        else df.repartition(ASSET)
    )


def plan_slicing(df: DataFrame, time: str, heavy: dict[int, int]) -> Slicing | None:
    """Plan time slices for the ``heavy`` assets in ``df``; return None if each fits in one task."""
    oversized = {
        bucket: slices for bucket, slices in heavy.items() if slices > _SLICES_PER_TASK
    }
    if not oversized:
        return None
    num_ranges = min(QUANTILES, max(oversized.values()))
    # The number of quantiles is capped, so the sample size can be capped too.
    sample_scale = min(1.0, _SLICES_PER_TASK * QUANTILES / sum(oversized.values()))
    sampled_times = _sample(df.filter(in_buckets(oversized)).select(time), sample_scale)
    quantiles = sampled_times.select(epoch_micros(time).alias("micros")).approxQuantile(
        "micros",
        [step / num_ranges for step in range(num_ranges + 1)],
        0.1 / num_ranges,
    )
    bound_counts = Counter(map(int, quantiles or [0]))
    return Slicing(
        buckets=tuple(oversized),
        cuts=tuple(sorted(bound_counts)),
        parts=math.ceil(max(oversized.values()) / num_ranges),
        crowded=tuple(bound for bound, count in bound_counts.items() if count > 1),
        tasks=math.ceil(sum(oversized.values()) / _SLICES_PER_TASK),
    )


def _sample(df: DataFrame, scale: float = 1.0) -> DataFrame:
    heavy_threshold = int(
        df.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
    )
    return df.sample(
        scale * min(1.0, _SAMPLED_ROWS_OF_A_HEAVY_ASSET / heavy_threshold), seed=0
    )


def _format_timestamps(timestamps: tuple[int, ...]) -> list[str]:
    lower, upper = (
        (limit - EPOCH) // MICROSECOND for limit in (datetime.min, datetime.max)
    )
    return [
        str(EPOCH + min(max(micros, lower), upper) * MICROSECOND)
        for micros in timestamps
    ]
