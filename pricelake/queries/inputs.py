"""Input tables and default parameter values for the queries."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas
from pricelake.lake import Lake
from pricelake.layers import gold, serving, silver
from pricelake.layers.bronze import Bronze
from pricelake.plans.archive import read_full_bronze
from pricelake.sources import files, scratch
from pricelake.sources.append_table import AppendTable
from pricelake.sources.landing import LandingZone
from pricelake.sources.parquet import read_folders, read_parquet, stream_parquet
from pricelake.sources.versioned_table import VersionedTable

# CLOCK is the cutoff for bronze data; all responses have landed by NEXT_CLOCK.
CLOCK = datetime(2024, 1, 31)
NEXT_CLOCK = datetime(2024, 2, 2)

# The market leader, used as the dashboard's default asset.
LEADER = "korvanite"

SCHEMAS = {
    "tracked_assets": schemas.TRACKED_ASSETS,
    "snapshot_payloads": schemas.SNAPSHOT_RESPONSES,
    "range_payloads": schemas.RANGE_RESPONSES,
    "bronze_live": schemas.LIVE,
    "bronze_history": schemas.HISTORY,
    "bridged_history": schemas.HISTORY,
}


@dataclass(frozen=True)
class StoredGold:
    """A single version of the gold table, the only input to serving queries on a lake."""

    table: DataFrame

    def rows(self) -> DataFrame:
        return self.table

    def latest(self) -> DataFrame:
        return serving.get_latest_per_asset(self.table)

    def of_asset(self, coin_id: str | None) -> "StoredGold":
        return StoredGold(serving.filter_by_asset(self.table, coin_id))

    stored = quotes = rows
    latest_quotes = latest


@dataclass(frozen=True)
class DerivedGold:
    """Gold computed on demand from the required bronze rows, for folders with no gold table."""

    bronze: Bronze
    clock: datetime

    def rows(self) -> DataFrame:
        return gold.price_trends(self.bronze, self.clock)

    def latest(self) -> DataFrame:
        return gold.latest_trends(self.bronze, self.clock)

    def of_asset(self, coin_id: str | None) -> "DerivedGold":
        return DerivedGold(self.bronze.of_asset(coin_id), self.clock)

    def stored(self) -> DataFrame:
        """Write the gold rows to a scratch lake and read them back."""
        table = scratch_lake(self.bronze.live.sparkSession).gold
        table.replace(self.rows())
        return table.read()

    def quotes(self) -> DataFrame:
        """Return the gold rows without computing the trend columns."""
        return gold.get_served_quotes(self.bronze, self.clock)

    def latest_quotes(self) -> DataFrame:
        return gold.latest_quotes(self.bronze, self.clock)


@dataclass(frozen=True)
class Tables:
    """Input tables stored in a folder, each as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    def tracked(self) -> DataFrame:
        return self.read("tracked_assets")

    def snapshots(self) -> DataFrame:
        return self.read("snapshot_payloads")

    def ranges(self) -> DataFrame:
        return self.read("range_payloads")

    def live(self) -> DataFrame:
        return self.read("bronze_live")

    def history(self) -> DataFrame:
        return self.read("bronze_history")

    def bronze(self) -> Bronze:
        return Bronze(self.live(), self.history())

    def quotes(self) -> DataFrame:
        return self.bronze().quotes()

    def bridged_history(self) -> DataFrame:
        """Read the optional archive of bridged assets, returning no rows if it is missing."""
        path = self.path("bridged_history")
        existing_paths = [path] if files.exists(self.spark, path) else []
        return read_folders(self.spark, existing_paths, schemas.HISTORY)

    def publish_silver(self) -> None:
        silver.publish_view(
            self.spark, self.path("bronze_live"), self.path("bronze_history")
        )

    def gold(self, clock: datetime) -> DerivedGold | StoredGold:
        return DerivedGold(self.bronze(), clock)

    def land_snapshots(self, lake: Lake) -> LandingZone:
        """Replay the archived snapshot responses into the lake's landing zone."""
        lake.landed_snapshots.add(self.snapshots())
        return lake.landed_snapshots

    def land_ranges(self, lake: Lake) -> LandingZone:
        """Replay the archived backfill responses into the lake's landing zone."""
        lake.landed_ranges.add(self.ranges())
        return lake.landed_ranges


class LakeTables(Tables):
    """The five input tables, read from the lake at ``folder``. Batch reads include archived rows."""

    def _table(self, name: str) -> LandingZone | AppendTable | VersionedTable:
        lake = Lake(self.spark, self.folder)
        return {
            "tracked_assets": lake.tracked_assets,
            "snapshot_payloads": lake.landed_snapshots,
            "range_payloads": lake.landed_ranges,
            "bronze_live": lake.live,
            "bronze_history": lake.history,
        }[name]

    def read(self, name: str) -> DataFrame:
        if name.startswith("bronze_"):
            bronze = read_full_bronze(Lake(self.spark, self.folder))
            df = bronze.live if name == "bronze_live" else bronze.history
        else:
            df = self._table(name).read()
        return df.select(SCHEMAS[name].names)

    def stream(self, name: str) -> DataFrame:
        table = self._table(name)
        if not isinstance(table, VersionedTable):
            return table.stream().select(SCHEMAS[name].names)
        # A versioned table's files include superseded rows, so stream a copy of the current version.
        staging_path = f"{scratch.create_temp_folder(self.spark, name)}/rows"
        self.read(name).write.parquet(staging_path)
        return stream_parquet(self.spark, staging_path, SCHEMAS[name])

    def publish_silver(self) -> None:
        Lake(self.spark, self.folder).publish_silver()

    def gold(self, clock: datetime) -> StoredGold:
        """Return the gold table from the last completed refresh; ``clock`` is ignored."""
        return StoredGold(Lake(self.spark, self.folder).gold.read())


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in ``folder``, which is either a lake or a folder of Parquet tables."""
    folder = str(folder).rstrip("/")
    return (
        LakeTables(spark, folder)
        if Lake(spark, folder).exists()
        else Tables(spark, folder)
    )


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake that lasts for the lifetime of the application."""
    return Lake(spark, scratch.create_temp_folder(spark, "lake"))
