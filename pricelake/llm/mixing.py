"""Mix sources to target weights by hash thresholds, with built-in functions and without sorting.

Each source reaches its target through a number of full passes plus one partial pass, which samples
the documents whose hash is below a threshold. A histogram of sizes by source and hash bucket
locates the bucket where the budget is exhausted, and only that bucket is subdivided. Samples are
nested: a larger budget selects a superset of what a smaller one selects.

Documents are only aggregated and filtered, so a source may be of any size. Window functions run
over the rows of one histogram or over one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricelake.llm.frames import stored
from pricelake.sources.scratch import unique_name

# Four levels of 2,048 buckets distinguish 2**44 hashes, enough to isolate a single document.
_LEVELS = 4
_BITS_PER_LEVEL = 11


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in cycle]), source_index % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per ``source``.

    The other columns are ``source_size``, ``target``, ``passes``, ``threshold`` and ``seed``.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size`` and is scanned several times. The budget,
    ``fraction`` of the total size, is allocated by ``weights`` (``source``, ``weight``). Targets
    are capped at ``max_passes`` times the source size, and the excess is redistributed by weight.
    Each source's sample is within half a document of its target.

    A null source is treated as a regular source and a null size as 0. Sources without a positive
    weight are not sampled, and multiple weights for one source are summed.
    """
    doc_sizes = doc_sizes.select(
        "source",
        coalesce("size", lit(0)).alias("size"),
        _sampling_hash(lit(seed)).alias("draw"),
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = stored(
        _compute_targets(doc_sizes, weights, fraction, max_passes).withColumns(
            {
                "passes": passes.cast("int"),
                "wanted": col("target") - passes * col("source_size"),
                "threshold": lit(0).cast("long"),
            }
        )
    )
    for level in reversed(range(_LEVELS)):
        plan = stored(_refine_thresholds(plan, doc_sizes, level * _BITS_PER_LEVEL))
    should_round_up = coalesce(2 * col("wanted") > col("at_threshold"), lit(False))
    return plan.select(
        "source",
        "source_size",
        "target",
        "passes",
        (col("threshold") + should_round_up.cast("long")).alias("threshold"),
        lit(seed).alias("seed"),
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times the row is sampled.

    Sampling is keyed on ``doc_id``, so it is deterministic, and rows of a source with the same id
    (including null) get the same count. Sources missing from the plan get zero copies.
    """
    join_key = unique_name("source")
    plan_col = unique_name("plan")
    plan_lookup = plan.select(
        col("source").alias(join_key), struct("*").alias(plan_col)
    )
    source_plan = col(plan_col)
    copies = source_plan["passes"] + (
        _sampling_hash(source_plan["seed"]) < source_plan["threshold"]
    ).cast("int")
    size_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
    }
    return (
        docs.join(plan_lookup, col("source").eqNullSafe(col(join_key)), "left")
        .withColumns(size_columns | {"copies": coalesce(copies, lit(0))})
        .drop(join_key, plan_col)
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan`` samples it."""
    with_counts = with_copy_counts(
        docs.select("doc_id", "source", struct("*").alias("row")), plan
    )
    return with_counts.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _sampling_hash(seed: Column) -> Column:
    hashed = xxhash64(lit("mix"), seed, "doc_id")
    return shiftrightunsigned(hashed, 64 - _LEVELS * _BITS_PER_LEVEL)


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    right = right.withColumnRenamed("source", "other_source")
    return left.join(right, expr("source <=> other_source"), how).drop("other_source")


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_passes: int
) -> DataFrame:
    """Compute each source's target size by weighted water-filling, without iterating.

    Sources reach capacity in order of size per unit of weight. Assuming that all sources before a
    given one are capped yields a fill level for the rest, and the highest such level is correct.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    capacity = max_passes * col("source_size")

    window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_budget = fraction * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(running_window) - capacity
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    target = least(
        capacity, weight * coalesce(F.max("level").over(full_window), lit(0.0))
    )
    return (
        _join_on_source(source_sizes, weights, "left")
        .withColumn("level", when(weight > 0, remaining_budget / remaining_weight))
        .select("source", "source_size", target.alias("target"))
    )


def _refine_thresholds(plan: DataFrame, doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Extend each threshold by the bits of the bucket where cumulative size reaches ``wanted``."""
    plan = plan.drop("at_threshold")
    histogram = (
        _join_on_source(doc_sizes, plan.filter("wanted > 0"))
        .filter(shiftright("draw", shift + _BITS_PER_LEVEL) == col("threshold"))
        .groupBy("source", "wanted", shiftright("draw", shift).alias("bucket"))
        .agg(F.sum("size").alias("at_threshold"))
    )
    cumulative_size = F.sum("at_threshold").over(
        Window.partitionBy("source").orderBy("bucket")
    )
    boundary_buckets = (
        histogram.withColumn("below", cumulative_size - col("at_threshold"))
        .filter("below < wanted AND wanted <= below + at_threshold")
        .drop("wanted")
    )
    updates = {
        "threshold": coalesce("bucket", "threshold"),
        "wanted": col("wanted") - coalesce("below", lit(0)),
    }
    return (
        _join_on_source(plan, boundary_buckets, "left")
        .withColumns(updates)
        .drop("bucket", "below")
    )
