"""Reader for an hourly collector's live files, named ``YYYY/MM/DD/HH/<anything>_MMSS.parquet``.

The ``timestamp`` column holds the quote time. The fetch time is only available from the file path.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    least,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)

from pricelake.sources import files
from pricelake.sources.parquet import require_columns

_FILE_SCHEMA = "coin_id STRING, price DOUBLE, market_cap DOUBLE, total_volume DOUBLE, timestamp BIGINT"
_REQUIRED_COLUMNS = ("coin_id", "price", "market_cap", "timestamp")
_PATH_PATTERN = r"/(\d{4})/(\d\d)/(\d\d)/(\d\d)/[^/]*_(\d\d)(\d\d)\.parquet$"


def read_live_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root`` as live rows, giving each file its own negative ``payload_id``.

    Raises ``ValueError`` if a file lacks a required column or the fetch time cannot be parsed from
    its path. ``total_volume`` is optional.
    """
    raw_df = (
        spark.read.schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )
    path = col("_metadata.file_path")
    fetched_at = regexp_replace("name", _PATH_PATTERN, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
    live_df = (
        raw_df.withColumns(
            {"path": path, "name": regexp_extract(path, _PATH_PATTERN, 0)}
        )
        .withColumn("fetched_at", fetched_at)
        .withColumn("payload_id", bitwise_not(shiftrightunsigned(xxhash64("name"), 1)))
    )

    # Missing columns are read as null, so only check footers where a required column is all null.
    min_non_null_count = least(*map(count, _REQUIRED_COLUMNS)).alias("filled")
    file_stats_df = (
        live_df.groupBy("path", "name")
        .agg(min_non_null_count)
        .withColumn("fetched_at", fetched_at)
    )
    for file in file_stats_df.filter(
        "filled = 0 OR fetched_at IS NULL"
    ).toLocalIterator():
        if file.fetched_at is None:
            raise ValueError(f"{file.path} is not named YYYY/MM/DD/HH/..._MMSS.parquet")
        require_columns(spark, files.escape_glob(unquote(file.path)), _REQUIRED_COLUMNS)
    return live_df.withColumnRenamed("timestamp", "timestamp_s").drop("path", "name")
