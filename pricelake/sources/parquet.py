"""Batch and streaming Parquet readers with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.pricelake.streamBatchBytes"
DEFAULT_BATCH_BYTES = str(256 * 2**30)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current contents of the Parquet file or folder at ``path``."""
    return spark.read.schema(schema).parquet(path)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


def stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a reader that caps micro-batch size, so a restart redoes only one batch of a backlog."""
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet file or folder at ``path``, including files added later."""
    # Disable partition discovery so the schema is the same whether or not partitions exist yet.
    reader = stream_reader(spark, schema).option("recursiveFileLookup", "true")
    if path.endswith(".parquet"):
        # The file source rejects a single-file path but accepts a glob that matches it.
        path = f"{path[:-1]}[t]"
    return reader.parquet(path)


def require_columns(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> None:
    """Raise if ``path`` lacks required columns, which an explicit schema would read as null."""
    existing_columns = spark.read.parquet(path).columns
    if missing_columns := [
        name for name in required_columns if name not in existing_columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(1).limit(0), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )
