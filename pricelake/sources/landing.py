"""Landing zone for provider responses, stored as JSON Lines with one record per API call.

The body is kept as raw text so that malformed responses can still land and be validated later.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake.sources import files
from pricelake.sources.parquet import empty_dataframe, stream_reader

# Fail fast: a corrupt line indicates a problem in the collector, not the provider.
_READ_OPTIONS = {"mode": "FAILFAST"}
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class LandingZone:
    """The folder to which a collector writes one type of response."""

    spark: SparkSession
    path: str
    schema: StructType

    def add(self, responses_df: DataFrame) -> None:
        """Append responses, for example to replay archived or quarantined records."""
        writer = responses_df.select(self.schema.names).write.options(**_WRITE_OPTIONS)
        writer.mode("append").json(self.path)

    def read(self) -> DataFrame:
        """Read all responses currently in the landing zone."""
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).options(**_READ_OPTIONS).json(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream responses as they arrive."""
        reader = stream_reader(self.spark, self.schema).options(**_READ_OPTIONS)
        return reader.json(files.make_folder(self.spark, self.path))
