"""Parse backfill responses into history rows.

Response bodies have the form ``{"prices": [[ms, value], ...], "market_caps": [...]}``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from pricelake.functions import json, labels
from pricelake.functions.sharing import evaluate_once
from pricelake.functions.times import MILLISECOND, from_epoch, timestamp_literal
from pricelake.ingest import responses
from pricelake.operators.winners import deduplicate
from pricelake.sources.scratch import materialize

KEY = ("coin_id", "timestamp_utc")

# Prefer the newest chunk, then the first response. Bitwise NOT ranks the lowest value highest.
DEDUP_ORDER = ("~chunk_idx", "~payload_id")

_ARRAY_FIELDS = ("prices", "market_caps")
_BODY_SCHEMA = "STRUCT<prices: ARRAY<ARRAY<DOUBLE>>, market_caps: ARRAY<ARRAY<DOUBLE>>>"

# Integer milliseconds below this limit are exact as doubles and fit in a timestamp.
_MAX_MILLIS = 2**53
_DECIMAL_TIMESTAMP_PATTERN = r"\[\s*+-?\d++[.eE]"


def judge(responses_df: DataFrame) -> DataFrame:
    """Deduplicate and validate responses, adding ``outcome`` and, if accepted, both arrays."""

    def build_validity_predicate(field: str) -> str:
        is_valid_pair = f"size(pair) = 2 AND pair[0] = rint(pair[0]) AND abs(pair[0]) < {_MAX_MILLIS}"
        # 1 and 1.0 parse to the same double, so check the text. The cheaper body check runs first.
        json_exprs = ("body", f"get_json_object(body, '$.{field}')")
        has_decimal_timestamp = " AND ".join(
            f"{expr} RLIKE r'{_DECIMAL_TIMESTAMP_PATTERN}'" for expr in json_exprs
        )
        return f"""IF(
            parsed.{field} IS NULL,
            NOT array_contains(json_object_keys(body), '{field}'),
            forall(parsed.{field}, pair -> ({is_valid_pair}) IS TRUE) AND NOT ({has_decimal_timestamp}))"""

    parsed_expr = json.parse_strict(responses.BODY_IF_HTTP_OK, _BODY_SCHEMA)
    outcome = responses.outcome(
        bad_json=isnull("parsed"),
        bad_series=~F.expr(" AND ".join(map(build_validity_predicate, _ARRAY_FIELDS))),
    )
    array_columns = {
        field: F.expr(
            f"IF({responses.IS_ACCEPTED}, coalesce(parsed.{field}, array()), NULL)"
        )
        for field in _ARRAY_FIELDS
    }
    return (
        responses_df.dropDuplicates(["payload_id"])
        .withColumn("parsed", evaluate_once(parsed_expr))
        .withColumn("outcome", evaluate_once(outcome))
        .withColumns(array_columns)
        .drop("parsed")
    )


def explode_price_points(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per price point, with its response's last market cap for that timestamp.

    The two arrays are merged within each response row to avoid a shuffle. After sorting, a price
    directly follows its market cap; only duplicate timestamps require an array search.
    """
    merged_expr = """sort_array(concat(
        transform(market_caps, (pair, position) ->
            struct(bigint(pair[0]) AS millis, false AS is_price, position, pair[1] AS value)),
        transform(prices, (pair, position) ->
            struct(bigint(pair[0]) AS millis, true AS is_price, position, pair[1] AS value))))"""
    aligned_expr = """transform(merged, (point, index) -> struct(
        point,
        CASE WHEN NOT (point.is_price AND get(merged, index - 1).millis <=> point.millis) THEN NULL
             WHEN NOT merged[index - 1].is_price THEN merged[index - 1].value
             ELSE try_element_at(filter(market_caps, cap -> cap[0] = point.millis), -1)[1]
        END AS market_cap))"""
    lineage_columns = ("payload_id", "coin_id", "chunk_idx")
    return (
        responses.filter_accepted(validated_df, strict)
        .withColumn("merged", evaluate_once(merged_expr))
        .select(*lineage_columns, inline(F.expr(aligned_expr)))
        .filter("point.is_price")
        .select(
            *lineage_columns,
            "point.position",
            from_epoch("point.millis", MILLISECOND).alias("timestamp_utc"),
            col("point.value").alias("price_usd"),
            "market_cap",
        )
    )


def history_rows(validated_df: DataFrame) -> DataFrame:
    """Deduplicate points by asset and timestamp, keeping whole rows and their response lineage."""
    return deduplicate(
        explode_price_points(validated_df), KEY, [*DEDUP_ORDER, "~position"]
    ).drop("position")


def between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to points between ``start`` and ``end``, inclusive."""
    return df.filter(
        col("timestamp_utc").between(timestamp_literal(start), timestamp_literal(end))
    )


def preview(
    responses_df: DataFrame,
    start: datetime,
    end: datetime,
    num_rows: int = 15,
    strict: bool = False,
) -> DataFrame:
    """Return the earliest points of a trial fetch, without deduplication, and the total count."""
    points_df = materialize(
        between(explode_price_points(judge(responses_df), strict), start, end)
    )
    sort_columns = ("timestamp_utc", "coin_id", "payload_id", "position")
    preview_df = points_df.orderBy(*sort_columns).limit(num_rows)
    sorted_points = sort_array(
        collect_list(struct(*sort_columns, "price_usd", "market_cap"))
    )
    return preview_df.select(posexplode(sorted_points).alias("index", "point")).select(
        F.expr("index + 1 AS row_no"),
        "point.coin_id",
        "point.timestamp_utc",
        "point.price_usd",
        "point.market_cap",
        labels.plain_number("point.price_usd").alias("price_text"),
        labels.plain_number("point.market_cap").alias("cap_text"),
        points_df.selectExpr("count(*)").scalar().alias("total_rows"),
    )
