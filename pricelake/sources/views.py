"""SQL builders for views that read a table's latest data with its declared schema.

A view created from a DataFrame is pinned to its original file listing. A SQL view is resolved on
every query, but has no syntax for specifying a schema. Each scan therefore includes a Parquet
summary file (``_common_metadata``) that declares the schema.
"""

from io import BytesIO

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.sources import files, scratch
from pricelake.sources.versioned_table import VERSIONS_DIR, VersionedTable


def quote_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def folder_sql(spark: SparkSession, path: str, schema: StructType) -> str:
    """Build a SQL relation over all Parquet files under ``path``, which may still be empty."""
    schema_folder = scratch.create_temp_folder(spark, "schema")
    _write_empty_parquet(spark, f"{schema_folder}/_common_metadata", schema)
    return f"parquet.{_quote_identifier(path)} WITH ('path' = {quote_literal(schema_folder)})"


def versioned_sql(table: VersionedTable) -> str:
    """Build a SQL relation over the table's current rows, pruning old versions before the scan."""
    spark = table.spark
    # An empty placeholder ensures that even a new table has the partition columns used for pruning.
    placeholder = f"{table.path}/version=0000000000-empty/part=0/empty.parquet"
    if not files.exists(spark, placeholder):
        _write_empty_parquet(spark, placeholder, table.schema)

    manifests = _quote_identifier(
        files.make_folder(spark, f"{table.path}/{VERSIONS_DIR}")
    )
    latest_manifest_sql = "from_json(max_by(value, _metadata.file_name), 'folders MAP<STRING, ARRAY<STRING>>')"
    partition_folders_sql = (
        f"(SELECT {latest_manifest_sql}.folders FROM text.{manifests})[string(part)]"
    )
    snapshot_sql = f"""{folder_sql(spark, table.path, table.schema)}
        WHERE array_contains({partition_folders_sql}, concat('version=', version, '/part=', part))"""
    columns = ", ".join(table.schema.names)
    return f"""(
        SELECT {columns} FROM (
            SELECT {columns}, 1 AS _rank FROM {snapshot_sql} AND size({partition_folders_sql}) = 1
            UNION ALL
            SELECT {columns}, {table.rank_sql()} FROM {snapshot_sql} AND size({partition_folders_sql}) > 1)
        WHERE _rank = 1 AND {table.stands_if})"""


def _quote_identifier(path: str) -> str:
    return "`{}`".format(path.replace("`", "``"))


def _write_empty_parquet(spark: SparkSession, path: str, schema: StructType) -> None:
    buffer = BytesIO()
    pq.write_metadata(to_arrow_schema(schema), buffer)
    files.create(spark, path, buffer.getvalue())
