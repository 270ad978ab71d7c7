"""Table definitions and storage layout of a lake under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.ingest import ranges
from pricelake.layers import silver
from pricelake.layers.bronze import Bronze
from pricelake.layers.gold import DEFAULT_RULES, GoldRules
from pricelake.sources import files
from pricelake.sources.append_table import AppendTable
from pricelake.sources.landing import LandingZone
from pricelake.sources.versioned_table import (
    VersionedTable,
    partition_by_asset,
    partition_by_days,
)


@dataclass(frozen=True)
class Lake:
    """The tables under ``root``, which need not exist yet.

    ``asset_buckets`` and ``partition_days`` control how much data an update rewrites. For a large
    lake, use more buckets and daily partitions. Either can be changed later; a table adopts the
    new value on its next full overwrite.
    """

    spark: SparkSession
    root: str
    rules: GoldRules = DEFAULT_RULES
    asset_buckets: int = 16
    partition_days: int = 7

    @property
    def landed_snapshots(self) -> LandingZone:
        return LandingZone(
            self.spark, f"{self.root}/landing/snapshots", schemas.SNAPSHOT_RESPONSES
        )

    @property
    def landed_ranges(self) -> LandingZone:
        return LandingZone(
            self.spark, f"{self.root}/landing/ranges", schemas.RANGE_RESPONSES
        )

    @property
    def tracked_assets(self) -> VersionedTable:
        return self.table("tracked_assets", schemas.TRACKED_ASSETS)

    @property
    def live(self) -> AppendTable:
        key = ("payload_id", "coin_id")
        partition_columns = tuple(schemas.HOUR_PARTITIONS.names)
        return self._log("bronze/live", schemas.STORED_LIVE, key, partition_columns)

    @property
    def compacted_live(self) -> VersionedTable:
        path = f"{self.root}/bronze/live_compacted"
        key = ("coin_id", "timestamp_s")
        partitioning = partition_by_days("quote_date", 1)
        return VersionedTable(
            self.spark, path, schemas.COMPACTED_LIVE, key, partitioning
        )

    @property
    def history(self) -> VersionedTable:
        return self.table_by_asset(
            "bronze/history",
            schemas.STORED_HISTORY,
            ranges.KEY,
            prefer=ranges.DEDUP_ORDER,
        )

    @property
    def rejected_snapshots(self) -> AppendTable:
        return self._log(
            "quarantine/snapshots", schemas.REJECTED_SNAPSHOTS, ("payload_id",)
        )

    @property
    def rejected_ranges(self) -> AppendTable:
        return self._log("quarantine/ranges", schemas.REJECTED_RANGES, ("payload_id",))

    @property
    def rejected_quotes(self) -> VersionedTable:
        return self.table("quarantine/quotes", schemas.REJECTED_QUOTES)

    @property
    def silver(self) -> VersionedTable:
        """An optional materialized alternative to the silver view. Gold does not depend on it.

        Upserts never delete rows, so overwrite this table after a backfill has replaced assets.
        """
        return self.table_by_time(
            "silver", schemas.SILVER, silver.KEY, prefer=silver.PREFERENCE
        )

    @property
    def gold(self) -> VersionedTable:
        return self.table("gold", schemas.GOLD)

    @property
    def gold_inputs(self) -> VersionedTable:
        """The silver rows that gold depends on, persisted between incremental refreshes."""
        return self.table("state/gold_inputs", schemas.SILVER)

    @property
    def silver_failures(self) -> VersionedTable:
        """The silver rows that failed a check in the last incremental refresh."""
        return self.table("state/silver_failures", schemas.SILVER)

    def exists(self) -> bool:
        """Return whether the tracked assets table, a bronze table or the gold table exists."""
        table_paths = (
            "tracked_assets/_versions",
            "bronze/live",
            "bronze/history",
            "gold/_versions",
        )
        return any(
            files.exists(self.spark, f"{self.root}/{path}") for path in table_paths
        )

    def tracked(self) -> DataFrame:
        """Read the tracked assets. Raise if the table is missing, to avoid dropping every quote."""
        if not self.tracked_assets.exists():
            raise ValueError(
                f"The lake at {self.root} has no list of tracked assets yet"
            )
        return self.tracked_assets.read()

    def bronze(self) -> Bronze:
        """Read the current snapshot of both bronze tables."""
        return Bronze(self.live.read(), self.history.read())

    def publish_silver(self) -> None:
        """Register the ``silver_prices`` view, which stays up to date with both bronze tables."""
        live_path = files.make_folder(self.spark, self.live.locations()[-1])
        silver.publish_view(self.spark, live_path, self.history)

    def register_views(self) -> None:
        """Register silver and current snapshots of the stored tables as views in this session."""
        self.publish_silver()
        bronze = self.bronze()
        views = {
            "tracked_assets": self.tracked_assets.read(),
            "bronze_live": bronze.live,
            "bronze_history": bronze.history,
            "silver_failures": self.silver_failures.read(),
            "gold_price_trends": self.gold.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def table(self, name: str, schema: StructType) -> VersionedTable:
        """Return a table that is always overwritten in full."""
        return VersionedTable(self.spark, f"{self.root}/{name}", schema)

    def table_by_asset(
        self, name: str, schema: StructType, key: tuple[str, ...], **rules
    ) -> VersionedTable:
        """Return a table partitioned by asset bucket; ``rules`` resolve duplicate keys."""
        partitioning = partition_by_asset(self.asset_buckets)
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, key, partitioning, **rules
        )

    def table_by_time(
        self, name: str, schema: StructType, key: tuple[str, ...], **rules
    ) -> VersionedTable:
        """Return a table time-partitioned on the last column of its key."""
        partitioning = partition_by_days(key[-1], self.partition_days)
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, key, partitioning, **rules
        )

    def _log(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...],
        partition_columns: tuple[str, ...] = (),
    ) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/{name}", schema, key, partition_columns
        )
