"""Tests for table storage, scratch space, the catalog and external file imports."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelake import schemas
from pricelake.functions.times import DAY, EPOCH, MICROSECOND, MILLISECOND
from pricelake.plans import ingestion
from pricelake.queries.inputs import CLOCK
from pricelake.sources import files, hour_folders, scratch
from pricelake.sources.history_files import read_history_files
from pricelake.sources.versioned_table import partition_by_days
from tests.made_up import make_df, collect_sorted

OLD_TIMESTAMP = CLOCK - 90 * DAY


@pytest.fixture
def table(lake):
    key_columns = ("coin_id", "observed_at")
    return lake.table_by_time("prices", schemas.PRICES, key_columns, prefer=("price",))


def make_prices(spark, *rows):
    return make_df(spark, schemas.PRICES, list(rows))


def test_append_preserves_existing_files_and_compaction_preserves_rows(spark, table):
    table.replace(
        make_prices(
            spark, ("a", OLD_TIMESTAMP, 5.0), ("a", CLOCK, 5.0), ("c", CLOCK, 5.0)
        )
    )
    initial_files = set(table.read().inputFiles())
    updates_df = make_prices(
        spark, ("a", CLOCK, 6.0), ("b", CLOCK, None), ("c", CLOCK, 4.0)
    )
    for _ in range(2):
        table.append(updates_df)
        assert [row[2] for row in collect_sorted(table.read())] == [5.0, 6.0, None, 5.0]
    assert (
        initial_files < set(table.read().inputFiles())
        and table.read_offers().count() == 9
    )

    table.compact()
    assert [row[2] for row in collect_sorted(table.read_offers())] == [
        5.0,
        6.0,
        None,
        5.0,
    ]
    assert len(initial_files & set(table.read().inputFiles())) == 1


def test_journal_finds_its_length_without_listing_files(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    for entry_count in range(20):
        assert journal.length() == entry_count
        journal.create(entry_count + 1, "entry")


def test_table_keeps_its_partitioning_when_config_changes(spark, table):
    table.replace(make_prices(spark, ("a", CLOCK, 1.0)))
    reconfigured = replace(table, partitioning=partition_by_days("observed_at", 1))
    reconfigured.append(make_prices(spark, ("a", CLOCK, 2.0)))
    assert collect_sorted(table.read()) == [("a", CLOCK, 2.0)]


def test_second_writer_cannot_commit_the_same_version(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_landing_zone_round_trips_responses(spark, lake):
    rows = [
        (1, CLOCK + MICROSECOND, None, None),
        (2, CLOCK, 200, ""),
        (3, CLOCK, 200, '\n"é\\\r'),
    ]
    lake.landed_snapshots.add(make_df(spark, schemas.SNAPSHOT_RESPONSES, rows))
    assert collect_sorted(lake.landed_snapshots.read()) == rows


def test_scratch_scope_removes_only_its_own_temp_directories(spark):
    unscoped_dir = Path(scratch.create_temp_folder(spark, "kept"))
    with scratch.scope():
        scoped_dir = Path(scratch.create_temp_folder(spark, "brief"))
        assert scoped_dir.is_dir() and str(scoped_dir.parent) == spark.conf.get(
            "spark.checkpoint.dir"
        )
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_temp_folder(
            SimpleNamespace(sparkContext=context, conf={}), "stage"
        )


def test_catalog_discovers_new_partitions_and_files(spark, tmp_path):
    def write_partition_file(partition, name, *assets):
        (tmp_path / partition).mkdir(parents=True, exist_ok=True)
        arrow_table = pa.table({"coin_id": assets, "timestamp_s": range(len(assets))})
        pq.write_table(arrow_table, tmp_path / partition / f"{name}.parquet")

    def refresh_and_report():
        table_name = hour_folders.update_catalog(spark, str(tmp_path), "hours")
        return collect_sorted(hour_folders.partition_report(spark.table(table_name)))

    write_partition_file("2024/01/02/03", "first", "a", "a")
    assert refresh_and_report() == [("2024", "01", "02", "03", 2, 1, 0, 1)]
    write_partition_file("2024/01/02/03", "retry", "A")
    write_partition_file("2024/01/02/04", "first", "a")
    expected = [
        ("2024", "01", "02", "03", 3, 2, 0, 1),
        ("2024", "01", "02", "04", 1, 1, 0, 0),
    ]
    assert refresh_and_report() == expected == refresh_and_report()
    assert spark.sql("SELECT * FROM raw_hours WHERE hour = '04'").count() == 1


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_catalog_merges_column_present_in_only_some_new_partitions(spark, tmp_path):
    write_parquet(tmp_path / "2024/01/02/00/a.parquet", coin_id=["a"], price=[1.0])
    known_columns = spark.table(
        hour_folders.update_catalog(spark, str(tmp_path), "drift")
    ).columns
    for hour in range(1, 6):
        extra_columns = {"rank": [hour]} if hour in (2, 3) else {}
        write_parquet(
            tmp_path / f"2024/01/02/0{hour}/a.parquet", coin_id=["a"], **extra_columns
        )
    for _ in range(2):
        table_name = hour_folders.update_catalog(spark, str(tmp_path), "drift")
        assert collect_sorted(
            hour_folders.column_report(spark, table_name, known_columns)
        ) == [
            ("coin_id", "string", False, "2024/01/02/00", "2024/01/02/05", 6, 6),
            ("price", "double", False, "2024/01/02/00", "2024/01/02/00", 6, 1),
            ("rank", "bigint", True, "2024/01/02/02", "2024/01/02/03", 6, 2),
        ]


def test_live_file_import_is_idempotent_and_rejects_missing_columns(lake, tmp_path):
    root = tmp_path / "old feed"
    null_market_caps = pa.nulls(2, pa.float64())
    quotes = {"coin_id": ["a", "a"], "price": [1.0, 1.0], "timestamp": [7, 7]}
    for name in ("run_3007", "run_4500"):
        write_parquet(
            root / f"2024/03/10/02/{name}.parquet",
            market_cap=null_market_caps,
            **quotes,
        )
        ingestion.import_live_files(lake, str(root))
    fetch_times = [datetime(2024, 3, 10, 2, 30, 7)] * 2 + [
        datetime(2024, 3, 10, 2, 45)
    ] * 2
    stored_df = lake.live.read().select("timestamp_s", "fetched_at", "hour")
    assert collect_sorted(stored_df) == [
        (7, fetched_at, "02") for fetched_at in fetch_times
    ]

    write_parquet(root / "2024/03/10/03/run_0000.parquet", **quotes)
    with pytest.raises(
        ValueError, match="run_0000.parquet lacks the columns market_cap"
    ):
        ingestion.import_live_files(lake, str(root))
    assert lake.live.read().count() == 4


def test_history_files_with_different_schemas_read_as_one_table(spark, tmp_path):
    def write_history_file(asset, ts, price, market_cap, unit="ns"):
        timestamps = pd.Series([ts], dtype=f"datetime64[{unit}]").dt.tz_localize("UTC")
        data = {
            "coin_id": asset,
            "timestamp": timestamps,
            "price_usd": [price],
            "market_cap": [market_cap],
        }
        pd.DataFrame(data).to_parquet(tmp_path / f"{asset}.parquet", index=False)

    recent_ts = CLOCK + 999 * MILLISECOND
    pre_epoch_ts = EPOCH - MILLISECOND
    write_history_file("a b+é%20", recent_ts, 1.5, 2.5)
    write_history_file("int[1]{x}", pre_epoch_ts, 3, 2**53)
    write_history_file("none", recent_ts, None, None)
    write_history_file("us", recent_ts, 1.5, 7, unit="us")
    write_history_file("ms", recent_ts, 1.5, 7, unit="ms")
    assert collect_sorted(read_history_files(spark, str(tmp_path))) == [
        ("a b+é%20", recent_ts, 1.5, 2.5, "double"),
        ("int[1]{x}", pre_epoch_ts, 3.0, 2.0**53, "integer"),
        ("ms", recent_ts, 1.5, 7.0, "integer"),
        ("none", recent_ts, None, None, "null"),
        ("us", recent_ts, 1.5, 7.0, "integer"),
    ]
