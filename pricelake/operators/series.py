"""Skew-aware window functions over each asset's time series.

``Window.partitionBy("coin_id")`` is the cheapest plan for nearly every asset, but does not scale
to a hot key with a third of all rows. A :class:`Series` therefore uses two plans. Ordinary assets
are shuffled once, by asset, into a number of partitions based on their row count, and every later
window reuses that shuffle. Heavy (skewed) assets are split into time slices, and each slice gets
the few context rows it needs from the other slices.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    dense_rank,
    desc,
    desc_nulls_first,
    expr,
    flatten,
    inline,
    isnull,
    lead,
    lit,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from pricelake.functions.times import interval_literal
from pricelake.operators.slicing import (
    ASSET,
    SLICE,
    Slicing,
    in_buckets,
    plan_slicing,
    repartition_by_asset,
    detect_skewed_assets,
)
from pricelake.operators.winners import deduplicate

_IS_CONTEXT = "_is_context"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate per asset, computed in reverse time order if ``backward`` is set.

    ``aggregate`` must be able to merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    The window frame includes rows with the same timestamp. ``exclusive`` excludes the current row
    and requires unique timestamps.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    exclusive: bool = False

    def over(self, name: str, partition_cols: Sequence[str], order_col: str) -> Column:
        direction = desc_nulls_first if self.backward else asc_nulls_first
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        if self.exclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(name).over(window)


@dataclass(frozen=True)
class Lookback:
    """The history that windows need: ``instants`` timestamps before the ``wanted`` end of a series.

    All other older rows are pruned, nearly all of them before the shuffle.
    """

    wanted: Column
    instants: int

    def prune(
        self,
        df: DataFrame,
        time: str,
        precedence: Sequence[str],
        heavy_buckets: Collection[int],
    ) -> DataFrame:
        older_df = df.filter(~self.wanted)
        if heavy_buckets:
            # A heavy asset may have any number of duplicates of one timestamp. Salt by input
            # partition so that they are deduplicated without all being shuffled to one task.
            salt = when(in_buckets(heavy_buckets), spark_partition_id())
            latest_df = filter_latest_timestamps(
                older_df.withColumn("_salt", salt), time, self.instants, "_salt"
            )
            lookback_df = deduplicate(
                latest_df, [ASSET, "_salt", time], precedence
            ).drop("_salt")
        else:
            lookback_df = filter_latest_timestamps(older_df, time, self.instants)
        return df.filter(self.wanted).unionByName(lookback_df)


@dataclass(frozen=True)
class Series:
    """Per-asset time series: ``ordinary`` assets whole, ``heavy`` assets split by ``slicing``."""

    time: str
    ordinary: DataFrame
    heavy: DataFrame | None = None
    slicing: Slicing | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        precedence: Sequence[str],
        time: str = "observed_at",
        apart: Sequence[str] = (),
        warm_up: Lookback | None = None,
    ) -> "Series":
        """Build a series deduplicated by asset, ``time`` and the columns in ``apart``.

        The row with the highest ``precedence`` is kept for each key.
        """
        key_cols = [time, *apart]
        output_filter = warm_up.wanted if warm_up else lit(True)
        heavy_slices, ordinary_slices = detect_skewed_assets(df, output_filter)
        slicing = plan_slicing(df.filter(output_filter), time, heavy_slices)
        unsliced_buckets = heavy_slices.keys() - (slicing.buckets if slicing else ())

        def prune_history(subset_df: DataFrame, buckets: Collection[int]) -> DataFrame:
            return (
                warm_up.prune(subset_df, time, precedence, buckets)
                if warm_up
                else subset_df
            )

        def repartition_and_deduplicate(subset_df: DataFrame) -> DataFrame:
            num_slices = ordinary_slices + sum(
                heavy_slices[bucket] for bucket in unsliced_buckets
            )
            return deduplicate(
                repartition_by_asset(subset_df, num_slices),
                [ASSET, *key_cols],
                precedence,
            )

        if slicing is None:
            return cls(
                time, repartition_and_deduplicate(prune_history(df, heavy_slices))
            )

        is_sliced = in_buckets(slicing.buckets)
        ordinary_df = prune_history(df.filter(~is_sliced), unsliced_buckets)
        heavy_df = prune_history(df.filter(is_sliced), slicing.buckets)
        if slicing.crowded:
            is_hot_timestamp = slicing.is_crowded(time)
            hot_df = deduplicate(
                heavy_df.filter(is_hot_timestamp), [ASSET, *key_cols], precedence
            )
            heavy_df = heavy_df.filter(~is_hot_timestamp).unionByName(hot_df)
        sliced_df = slicing.spread(slicing.label(heavy_df, time))
        deduplicated_df = deduplicate(sliced_df, [ASSET, SLICE, *key_cols], precedence)
        return cls(
            time, repartition_and_deduplicate(ordinary_df), deduplicated_df, slicing
        )

    def rows(self) -> DataFrame:
        """Return all assets as one DataFrame."""
        return self.summarize(lambda df: df)

    def summarize(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an aggregation that groups by asset; ordinary assets need no shuffle for it."""
        ordinary_df = aggregate(self.ordinary)
        if self.heavy is None:
            return ordinary_df
        return ordinary_df.unionByName(aggregate(self.heavy.drop(SLICE)))

    def summarize_parts(
        self,
        aggregate: Callable[[DataFrame, list[str]], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate each ordinary asset and heavy slice without a shuffle, then merge the slices.

        ``aggregate(df, partition_cols)`` may use any number of intermediate groups. Only the
        partial aggregates of slices are shuffled, and ``merge`` combines them per heavy asset.
        """
        ordinary_df = aggregate(self.ordinary, [ASSET])
        if self.heavy is None:
            return ordinary_df
        return ordinary_df.unionByName(
            merge(aggregate(self.heavy, [ASSET, SLICE]).drop(SLICE))
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Series":
        """Filter rows, or add and drop columns by name. Timestamps must not be modified."""
        heavy_df = None if self.heavy is None else transform(self.heavy)
        return replace(self, ordinary=transform(self.ordinary), heavy=heavy_df)

    def with_echoes(self, delay: timedelta) -> "Series":
        """Add a copy of every row, shifted forward by ``delay`` and flagged with ``is_echo``.

        This turns a lookup at a fixed time offset into a lookup of neighbouring rows.
        """
        time = col(self.time)
        shifted_time = when(col("is_echo"), time + interval_literal(delay)).otherwise(
            time
        )
        copy_flag = expr("explode(array(false, true))")
        duplicated = self.map(lambda df: df.withColumn("is_echo", copy_flag))
        shifted = duplicated.map(lambda df: df.withColumn(self.time, shifted_time))
        if self.heavy is None:
            return shifted
        slicing = self.slicing.repeated_after(delay)
        return replace(
            shifted, heavy=slicing.label(shifted.heavy, self.time), slicing=slicing
        )

    def trailing(
        self, n: int, compute: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> "Series":
        """Add columns that depend on the current row and at most ``n`` preceding rows.

        ``compute`` receives the DataFrame and a window that orders each asset's rows by time.
        """

        def get_preceding_rows(sliced_df: DataFrame) -> DataFrame:
            value_cols = [
                name
                for name in sliced_df.columns
                if name not in (ASSET, SLICE, self.time)
            ]
            slice_window = Window.partitionBy(ASSET, SLICE).orderBy(self.time)
            tails = (
                sliced_df.withColumn("_goes_on", lead(lit(True), n).over(slice_window))
                .filter("_goes_on IS NULL")
                .groupBy(ASSET, SLICE)
                .agg(
                    sort_array(collect_list(struct(self.time, *value_cols))).alias(
                        "tail"
                    )
                )
            )
            # No slice is empty, so the last `n` rows lie within the last `n` slices.
            preceding_slices = (
                Window.partitionBy(ASSET).orderBy(SLICE).rowsBetween(-n, -1)
            )
            newest_first = reverse(flatten(collect_list("tail").over(preceding_slices)))
            context_df = tails.select(
                ASSET, SLICE, F.slice(newest_first, 1, n).alias("rows")
            )
            return context_df.select(ASSET, SLICE, inline("rows"))

        def apply_window(df: DataFrame, partition_cols: list[str]) -> DataFrame:
            return compute(df, Window.partitionBy(*partition_cols).orderBy(self.time))

        return self.with_context(apply_window, get_preceding_rows)

    def running(
        self, within: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> "Series":
        """Add running aggregates, partitioned by asset and the columns in ``within``."""

        def compute_carryover(sliced_df: DataFrame) -> DataFrame:
            totals = sliced_df.groupBy(ASSET, SLICE, *within).agg(
                *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
            )
            return totals.withColumns(
                {
                    name: replace(spec, exclusive=True).over(
                        name, [ASSET, *within], SLICE
                    )
                    for name, spec in aggregates.items()
                }
            )

        def accumulate(df: DataFrame, partition_cols: list[str]) -> DataFrame:
            return df.withColumns(
                {
                    name: spec.over(name, [*partition_cols, *within], self.time)
                    for name, spec in aggregates.items()
                }
            )

        values = {name: spec.value for name, spec in aggregates.items()}
        return self.map(lambda df: df.withColumns(values)).with_context(
            accumulate, compute_carryover
        )

    def with_context(
        self,
        compute: Callable[[DataFrame, list[str]], DataFrame],
        build_context: Callable[[DataFrame], DataFrame],
    ) -> "Series":
        """Run ``compute(df, partition_cols)`` on whole ordinary assets and on heavy slices.

        ``build_context`` takes the sliced rows and returns context rows that represent the rest of
        the series in each slice. Their missing columns are null, and null timestamps sort first.
        They are dropped after ``compute``, which must pass unknown columns through.
        """
        ordinary_df = compute(self.ordinary, [ASSET])
        if self.heavy is None:
            return replace(self, ordinary=ordinary_df)
        context_df = self.slicing.spread(build_context(self.heavy)).withColumn(
            _IS_CONTEXT, lit(True)
        )
        padded_df = self.slicing.spread(
            self.heavy.unionByName(context_df, allowMissingColumns=True)
        )
        heavy_df = (
            compute(padded_df, [ASSET, SLICE])
            .filter(isnull(_IS_CONTEXT))
            .drop(_IS_CONTEXT)
        )
        return replace(self, ordinary=ordinary_df, heavy=heavy_df)


def filter_latest_timestamps(
    df: DataFrame, time: str, n: int, *within: str
) -> DataFrame:
    """Keep the rows at the latest ``n`` distinct timestamps per asset and ``within`` group.

    Spark applies this limit in every task before it shuffles.
    """
    newest_first = Window.partitionBy(ASSET, *within).orderBy(desc(time))
    ranked_df = df.withColumn("_age", dense_rank().over(newest_first))
    return ranked_df.filter(f"_age <= {n}").drop("_age")
