"""Versioned Parquet table with atomic commits and snapshot isolation.

Overwriting in place exposes partial results to readers and loses the old data if interrupted.
Instead, each write goes to a new folder and commits by creating a small numbered manifest that
lists the current folders. Readers see the previous version until the commit, and a DataFrame stays
pinned to the version it was read from. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from pricelake.sources import files
from pricelake.sources.parquet import conform_to_schema, read_folders
from pricelake.sources.scratch import unique_name

VERSIONS_DIR = "_versions"


def partition_by_asset(buckets: int) -> str:
    """Return a partition expression that hashes assets into a fixed number of buckets."""
    return f"pmod(xxhash64(coin_id), {buckets})"


def partition_by_days(time_column: str, days: int) -> str:
    """Return a partition expression mapping ``time_column`` to the start of its ``days``-day period."""
    epoch_day = f"coalesce(unix_date(CAST({time_column} AS DATE)), 0)"
    return f"date_from_unix_date(int(floor({epoch_day} / {days}) * {days}))"


@dataclass(frozen=True)
class Version:
    """A version manifest: each partition's folders, oldest first, and commit metadata (``notes``)."""

    number: int = 0
    partitioning: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table at ``path``, optionally partitioned by the SQL in ``partitioning``.

    Each write to a partitioned table is sorted by ``key`` across its files. When appends repeat a
    key, reads keep the row with the highest ``prefer`` values, breaking ties by the latest write.
    That row is returned only if it satisfies the ``stands_if`` predicate. The partitioning changes
    only when the whole table is replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: str | None = None
    prefer: tuple[str, ...] = ()
    stands_if: str = "true"

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.current().number > 0

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        if version_number := self._pointers().length():
            return Version(**json.loads(self._pointers().read(version_number)))
        return Version(partitioning=self.partitioning)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read current rows from ``partitions`` (default: all), shuffling only those with appends."""
        folder_groups = self._folders(partitions)
        df = self._scan([folders for folders in folder_groups if len(folders) == 1])
        if uncompacted_groups := [
            folders for folders in folder_groups if len(folders) > 1
        ]:
            ranked_df = self._scan(uncompacted_groups).selectExpr(
                "*", f"{self.rank_sql()} AS _rank"
            )
            df = df.union(ranked_df.filter("_rank = 1").drop("_rank"))
        return df.filter(self.stands_if)

    def read_offers(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read stored rows, including superseded ones, avoiding the deduplication shuffle."""
        return self._scan(self._folders(partitions))

    def rank_sql(self) -> str:
        """Return a window expression over a file scan that ranks each key's preferred rows as 1."""
        order_by = ", ".join([*self.prefer, "split_part(_metadata.file_path, '/', -3)"])
        return f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY struct({order_by}) DESC)"

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in ``df``."""
        partitions_df = (
            df.selectExpr(self.current().partitioning or "0").distinct().toDF("part")
        )
        return {
            partition
            for (partition,) in partitions_df.selectExpr("string(part)").collect()
        }

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df``, storing ``notes`` as metadata in the same commit."""
        self._write(df, Version(self.current().number, self.partitioning, notes=notes))

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, **notes
    ) -> None:
        """Overwrite only ``partitions`` with ``df``, which may also add new partitions."""
        if partitions:
            version = self.current()
            retained = {
                partition: folders
                for partition, folders in version.folders.items()
                if partition not in partitions
            }
            self._write(
                df,
                Version(
                    version.number,
                    version.partitioning,
                    retained,
                    version.notes | notes,
                ),
            )

    def append(self, df: DataFrame) -> None:
        """Upsert ``df`` (one row per key) as new files, without reading or rewriting stored data."""
        self._write(df, self.current())

    def compact(self) -> None:
        """Rewrite partitions that have appends, keeping only their current rows."""
        partitions = {
            partition
            for partition, folders in self.current().folders.items()
            if len(folders) > 1
        }
        self.replace_parts(partitions, self.read(partitions))

    def _pointers(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/{VERSIONS_DIR}")

    def _folders(self, partitions: Collection[str] | None) -> list[list[str]]:
        current_folders = self.current().folders
        return [
            folders
            for partition, folders in current_folders.items()
            if partitions is None or partition in partitions
        ]

    def _scan(self, folder_groups: list[list[str]]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}" for folders in folder_groups for folder in folders
        ]
        return read_folders(self.spark, paths, self.schema)

    def _write(self, df: DataFrame, base_version: Version) -> None:
        version_number = base_version.number + 1
        df = conform_to_schema(df, self.schema)
        folder = unique_name(f"version={version_number:010d}")
        if base_version.partitioning:
            # Unlike hashing, range partitioning splits a skewed partition or asset into even files.
            # _origin acts as a salt, doing the same for duplicates of a single key.
            sort_columns = ["part", *self.key]
            helper_columns = {
                "part": expr(base_version.partitioning),
                "_origin": spark_partition_id(),
            }
            repartitioned_df = (
                df.withColumns(helper_columns)
                .repartitionByRange(*sort_columns, "_origin")
                .drop("_origin")
            )
            writer = repartitioned_df.sortWithinPartitions(
                *sort_columns
            ).write.partitionBy("part")
            writer.parquet(f"{self.path}/{folder}")
        else:
            df.write.parquet(f"{self.path}/{folder}/part=0")

        folders = dict(base_version.folders)
        for path in files.glob_paths(self.spark, f"{self.path}/{folder}/part=*"):
            partition = path.rpartition("=")[2]
            folders[partition] = [
                *folders.get(partition, ()),
                f"{folder}/part={partition}",
            ]
        version = Version(
            version_number, base_version.partitioning, folders, base_version.notes
        )
        self._pointers().create(version_number, json.dumps(asdict(version)))
