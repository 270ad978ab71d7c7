"""Append-only Parquet table with support for idempotent writes."""

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake.sources import files
from pricelake.sources.parquet import (
    conform_to_schema,
    empty_dataframe,
    read_folders,
    read_parquet,
    stream_parquet,
)
from pricelake.sources.scratch import unique_name

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table at ``path`` with Hive-style ``column=value`` partitions.

    Rows with the same key must fall in the same partition, and partition values must be plain
    words or numbers. Each append finishes by recording its partitions in a journal, so consumers
    can read incrementally without listing the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def locations(self) -> list[str]:
        """Return the original table location plus one per archive run. The last is current."""
        return [
            self.path,
            *(f"{self.path}_kept/{run_id}" for run_id in self._archive_runs()),
        ]

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        location = self.locations()[-1]
        folders = [location] if files.exists(self.spark, location) else []
        return read_folders(self.spark, folders, self.schema)

    def stream(self) -> DataFrame:
        """Stream existing and newly appended rows, excluding partition columns."""
        folder = files.make_folder(self.spark, self.locations()[-1])
        return stream_parquet(self.spark, folder, self._file_schema())

    def appends(self) -> int:
        """Return the number of completed appends."""
        return self._journal().length()

    def read_since(self, offset: int) -> DataFrame:
        """Read whole partitions changed since append ``offset``, excluding partition columns."""
        entries = map(self._journal().read, range(offset + 1, self.appends() + 1))
        return self._read_folders(
            {partition for entry in entries for partition in json.loads(entry)}
        )

    def append(self, df: DataFrame, partitions: set[str] | None = None) -> None:
        """Append all rows of ``df``, rebalancing to avoid small or oversized files.

        Pass the folder names in ``partitions``, if known, to avoid an extra scan of ``df``.
        """
        partitions = self._folders_of(df) if partitions is None else partitions
        self._write(df, self.locations()[-1])
        self._journal().create(self.appends() + 1, json.dumps(sorted(partitions)))

    def append_new(self, df: DataFrame) -> None:
        """Append only rows with new keys, which makes it safe to retry an interrupted append.

        Only the target partitions of ``df`` are listed and scanned, in both table and archive.
        """
        partitions = self._folders_of(df)
        existing_df = self._read_folders(partitions, *self._archive_folders())
        self.append(df.join(existing_df, list(self.key), "left_anti"), partitions)

    def archive(self, retained_df: DataFrame, cold_df: DataFrame) -> None:
        """Atomically switch to ``retained_df`` in a new location and archive ``cold_df``."""
        previous_runs = self._archive_runs()
        run_id = unique_name("run")
        self._write(retained_df, f"{self.path}_kept/{run_id}")
        self._write(cold_df, f"{self.path}_archive/{run_id}")
        self._journal("_archives").create(
            len(previous_runs) + 1, json.dumps([*previous_runs, run_id])
        )

    def read_archive(self) -> DataFrame:
        """Read all archived rows."""
        archive_dfs = (
            read_parquet(self.spark, path, self.schema)
            for path in self._archive_folders()
        )
        return reduce(
            DataFrame.union, archive_dfs, empty_dataframe(self.spark, self.schema)
        )

    def _write(self, df: DataFrame, location: str) -> None:
        rebalanced_df = conform_to_schema(df, self.schema).hint(
            "rebalance", *self.partition_by
        )
        rebalanced_df.write.mode("append").partitionBy(*self.partition_by).parquet(
            location
        )

    def _archive_runs(self) -> list[str]:
        journal = self._journal("_archives")
        return (
            json.loads(journal.read(entry_count))
            if (entry_count := journal.length())
            else []
        )

    def _archive_folders(self) -> list[str]:
        return [f"{self.path}_archive/{run_id}" for run_id in self._archive_runs()]

    def _journal(self, name: str = "_appends") -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/{name}")

    def _folders_of(self, df: DataFrame) -> set[str]:
        if not self.partition_by:
            return {""}
        return {
            "/".join(
                f"{name}={row[name] or _NULL_PARTITION}" for name in self.partition_by
            )
            for row in df.select(*self.partition_by).distinct().collect()
        }

    def _read_folders(self, partitions: set[str], *extra_roots: str) -> DataFrame:
        roots = (self.locations()[-1], *extra_roots)
        paths = (f"{root}/{partition}" for root in roots for partition in partitions)
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return read_folders(self.spark, existing_paths, self._file_schema())

    def _file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
