"""Reader for history files written by pandas, which Spark cannot load as a single table.

The files use nanosecond timestamps, and their types were inferred per file: whole-number columns
became integers and all-null columns have the null type. Spark therefore loads them as binary files,
from any supported storage, and each task casts them to a common schema with Arrow. Each file
originally fit in a single process's memory; the size limit is 2 GB.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas

IMPORT_SCHEMA = schemas.schema(schemas.HISTORY, file_cap_type=schemas.TEXT)


def read_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``*.parquet`` in ``folder``, tagging each row with its file's ``market_cap`` type."""
    column_names = IMPORT_SCHEMA.names

    def classify_type(data_type: pa.DataType) -> str:
        if pa.types.is_null(data_type):
            return "null"
        return "integer" if pa.types.is_integer(data_type) else "double"

    def normalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        timestamps = batch["timestamp"].cast(pa.timestamp(batch["timestamp"].type.unit))
        columns = [
            batch["coin_id"].cast(pa.string()),
            pc.floor_temporal(timestamps, unit="microsecond").cast(pa.timestamp("us")),
            batch["price_usd"].cast(pa.float64(), safe=False),
            batch["market_cap"].cast(pa.float64(), safe=False),
            pa.repeat(classify_type(batch["market_cap"].type), len(batch)),
        ]
        return pa.record_batch(columns, column_names)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                yield from map(
                    normalize_batch, parquet_file.iter_batches(use_threads=False)
                )

    binary_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load(folder)
    )
    return binary_df.select("content").mapInArrow(decode_files, IMPORT_SCHEMA)
