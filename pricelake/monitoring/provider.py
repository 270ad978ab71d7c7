"""Provider monitoring: API call outcomes, schema drift and time series granularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, col, explode_outer, expr, lit

from pricelake.functions import json
from pricelake.functions.sharing import evaluate_once
from pricelake.functions.times import MILLISECOND, from_epoch
from pricelake.ingest import ranges, responses, snapshots

# Exclusive upper bounds on the median interval, in seconds, for sub-hourly and hourly data.
SUB_HOURLY_THRESHOLD_S = 1_800
HOURLY_THRESHOLD_S = 43_200


def build_run_log(validated_df: DataFrame, tracked_df: DataFrame) -> DataFrame:
    """Return each snapshot's outcome, with tracked and untracked quote counts if accepted."""
    response_cols = ("payload_id", "fetched_at", "status", "outcome")
    assets = explode_outer(expr(f"IF({responses.IS_ACCEPTED}, quotes.coin_id, NULL)"))

    def null_unless_accepted(count_expr: str, name: str) -> Column:
        return expr(f"IF({responses.IS_ACCEPTED}, {count_expr}, NULL) AS {name}")

    return (
        validated_df.select(*response_cols, assets.alias("coin_id"))
        .join(tracked_df.withColumn("is_tracked", lit(True)), "coin_id", "left")
        .groupBy(*response_cols)
        .agg(
            null_unless_accepted("count(is_tracked)", "tracked_quotes"),
            null_unless_accepted(
                "count(coin_id) - count(is_tracked)", "untracked_quotes"
            ),
        )
    )


def field_drift(landing_df: DataFrame) -> DataFrame:
    """Count daily occurrences of each field and JSON type in accepted and rejected snapshots."""
    name = json.strip_prefix("field.key")
    json_type = json.get_json_type("field.value")
    asset_fields = f"""transform(coalesce({json.parse_nested_entries("asset.value")}, array()),
                             field -> struct({name} AS field_name, {json_type} AS json_type))"""
    assets = json.parse_prefixed_entries(responses.BODY_IF_HTTP_OK)
    fields = f"inline(flatten(transform({assets}, asset -> {asset_fields})))"
    group_cols = ("fetch_date", "field_name", "json_type")
    return (
        landing_df.dropDuplicates(["payload_id"])
        .selectExpr("payload_id", "date(fetched_at) AS fetch_date", fields)
        .groupBy("payload_id", *group_cols)
        .count()
        .groupBy(*group_cols)
        .agg(expr("sum(count) AS occurrences"), expr("count(*) AS payloads"))
        .withColumn("is_known", col("field_name").isin(*snapshots.METRICS.values()))
    )


def infer_granularity(landing_df: DataFrame) -> DataFrame:
    """Infer the sampling interval of each accepted backfill response without exploding it."""
    times = "sort_array(array_distinct(transform(prices, pair -> bigint(pair[0]))))"
    intervals = """sort_array(transform(
        slice(times, 2, size(times)), (time, index) -> time - times[index]))"""
    median = (
        "(get(steps, (size(steps) - 1) div 2) + get(steps, size(steps) div 2)) / 2000"
    )
    granularity = f"""CASE WHEN median_step_s IS NULL THEN 'unknown'
                     WHEN median_step_s < {SUB_HOURLY_THRESHOLD_S} THEN 'finer'
                     WHEN median_step_s < {HOURLY_THRESHOLD_S} THEN 'hourly'
                     ELSE 'daily' END"""
    return (
        responses.filter_accepted(ranges.judge(landing_df))
        .withColumn("times", evaluate_once(times))
        .withColumn("steps", evaluate_once(intervals))
        .select(
            "payload_id",
            "coin_id",
            "chunk_idx",
            expr("bigint(size(times)) AS points"),
            from_epoch(array_min("times"), MILLISECOND).alias("first_at"),
            from_epoch(array_max("times"), MILLISECOND).alias("last_at"),
            expr(median).alias("median_step_s"),
        )
        .withColumn("granularity", expr(granularity))
    )
