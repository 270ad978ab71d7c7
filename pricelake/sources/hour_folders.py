"""Register ``YYYY/MM/DD/HH`` folders as a partitioned external table.

Spark's partition discovery only supports ``column=value`` folders. Registering each hour as a
partition with an explicit location enables partition pruning without moving any files.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.sources import files
from pricelake.sources.views import quote_literal

TABLE_PREFIX = "raw_"
PARTITION_COLUMNS = tuple(schemas.HOUR_PARTITIONS.names)

_FOLDER_PATTERN = "/".join("[0-9]" * width for width in (4, 2, 2, 2))
_PARTITIONS_PER_STATEMENT = 500
# Table property that stores the first and last hour in which each column appears.
_COLUMN_SPANS_PROPERTY = "column_hours"


def update_catalog(spark: SparkSession, root: str, name: str) -> str:
    """Register new hourly partitions under ``root`` in ``raw_<name>`` and return the table name.

    The table is created on the first call that finds a partition. Its schema evolves to include
    the columns of new files, and columns missing from a file are read as null.
    """
    table_name = f"{TABLE_PREFIX}{name}"
    paths_by_hour = {
        "/".join(path.split("/")[-4:]): path
        for path in _list_hour_partitions(spark, root)
    }
    registered_hours = _registered_hours(spark, table_name)
    new_hours = paths_by_hour.keys() - registered_hours
    # Recheck the schema of the latest registered hour, since it may have received more files.
    latest_hour = max(registered_hours, default=None)
    paths_to_scan = {
        hour: path
        for hour, path in paths_by_hour.items()
        if hour in new_hours or hour == latest_hour
    }
    if not paths_to_scan:
        return table_name

    merged_schema, spans = _columns_by_hour(spark, paths_to_scan)
    if spark.catalog.tableExists(table_name):
        existing_columns = spark.table(table_name).columns
        if new_fields := StructType(
            [field for field in merged_schema if field.name not in existing_columns]
        ):
            spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({new_fields.toDDL()})")
    else:
        spark.sql(
            f"CREATE TABLE {table_name} ({schemas.schema(merged_schema, schemas.HOUR_PARTITIONS).toDDL()})"
            f" USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {quote_literal(root)}"
        )
    for column, span in _column_spans(spark, table_name).items():
        hours = [*span, *spans.get(column, ())]
        spans[column] = min(hours), max(hours)
    spark.sql(
        f"ALTER TABLE {table_name} SET TBLPROPERTIES ({_COLUMN_SPANS_PROPERTY} = {quote_literal(json.dumps(spans))})"
    )

    clauses = [
        _partition_clause(hour, paths_by_hour[hour]) for hour in sorted(new_hours)
    ]
    for offset in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        partitions_sql = " ".join(clauses[offset : offset + _PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions_sql}")
    spark.catalog.refreshTable(table_name)
    return table_name


def column_report(
    spark: SparkSession, table_name: str, known_columns: Collection[str] = ()
) -> DataFrame:
    """Profile each data column: its type, first and last hour, and total and non-null row counts.

    ``is_new`` flags columns that are not in ``known_columns``.
    """
    df = spark.table(table_name)
    column_types = dict(df.dtypes)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(column_types[name]).alias("data_type"),
            lit(name not in known_columns).alias("is_new"),
            lit(first_hour).alias("first_folder"),
            lit(last_hour).alias("last_folder"),
            count("*").alias("row_count"),
            count(df[f"`{name}`"]).alias("filled_rows"),
        )
        for name, (first_hour, last_hour) in _column_spans(spark, table_name).items()
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def partition_report(live_df: DataFrame) -> DataFrame:
    """Return the row count, asset count and timestamp range of each hourly partition."""
    return live_df.groupBy(*PARTITION_COLUMNS).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT coin_id) AS assets"),
        expr("min(timestamp_s) AS min_timestamp_s"),
        expr("max(timestamp_s) AS max_timestamp_s"),
    )


def _list_hour_partitions(spark: SparkSession, root: str) -> list[str]:
    return files.glob_paths(spark, f"{root}/{_FOLDER_PATTERN}")


def _registered_hours(spark: SparkSession, table_name: str) -> set[str]:
    if not spark.catalog.tableExists(table_name):
        return set()
    partitions = spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    return {re.sub("[a-z]+=", "", partition) for (partition,) in partitions}


def _column_spans(spark: SparkSession, table_name: str) -> dict[str, list[str]]:
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    return json.loads(properties.get(_COLUMN_SPANS_PROPERTY, "{}"))


def _columns_by_hour(
    spark: SparkSession, paths_by_hour: dict[str, str]
) -> tuple[StructType, dict]:
    """Return the merged schema and the first and last hour in which each column appears.

    Parquet footers are read on the executors. Most columns appear in both the first and last
    partition; the rest are located by binary search.
    """
    hours = list(paths_by_hour)

    @cache
    def read_merged_schema(*selected_hours: str) -> StructType:
        return (
            spark.read.option("mergeSchema", "true")
            .parquet(*map(paths_by_hour.get, selected_hours))
            .schema
        )

    def find_first_hour(column: str, ordered_hours: list[str]) -> str:
        def prefix_has_column(index: int) -> bool:
            return column in read_merged_schema(*ordered_hours[: index + 1]).names

        index = (
            0
            if prefix_has_column(0)
            else bisect_left(range(len(hours)), True, key=prefix_has_column)
        )
        return ordered_hours[index]

    schema = read_merged_schema(*hours)
    search_orders = hours, hours[::-1]
    return schema, {
        name: [find_first_hour(name, order) for order in search_orders]
        for name in schema.names
    }


def _partition_clause(hour: str, path: str) -> str:
    spec = ", ".join(
        f"{column} = '{value}'"
        for column, value in zip(PARTITION_COLUMNS, hour.split("/"))
    )
    return f"PARTITION ({spec}) LOCATION {quote_literal(path)}"
