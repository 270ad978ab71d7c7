"""Test that archiving cold rows neither loses nor duplicates data and keeps gold and other jobs working."""

import pytest

from pricelake import schemas
from pricelake.functions.times import DAY, EPOCH, HOUR
from pricelake.layers import gold, silver
from pricelake.plans import archive, ingestion
from pricelake.queries.inputs import CLOCK
from pricelake.sources import files
from pricelake.streaming.ingestion import maintain_silver
from tests.made_up import make_df, live_row, collect_sorted

CUTOFF = gold.DEFAULT_RULES.served_from(CLOCK)
# The 30 days before the cutoff alternate between the live and history tables. Every row is duplicated.
LIVE = [live_row("a", CUTOFF - days * DAY, float(days)) for days in range(0, 31, 2)] * 2
HISTORY = [
    ("a", CUTOFF - days * DAY, float(days), None) for days in range(1, 31, 2)
] * 2
SHORT_SERIES = [live_row("new", CLOCK, 1.0), live_row("old", EPOCH, 0.0)]
EXPECTED_REPORT = [
    ("a", CUTOFF - 24 * DAY, 26, 24, 6, 6),
    ("new", CUTOFF, 1, 0, 0, 0),
    ("old", EPOCH, 1, 0, 0, 0),
]


@pytest.fixture
def filled(spark, lake):
    ingestion.import_live(lake, make_df(spark, schemas.LIVE, LIVE + SHORT_SERIES))
    ingestion.import_history(lake, make_df(spark, schemas.HISTORY, HISTORY))
    return lake


def collect_bronze(bronze):
    return collect_sorted(bronze.live), collect_sorted(bronze.history)


@pytest.mark.parametrize("stop_before", ["history/_versions", "live/_archives"])
def test_rerun_after_crash_does_not_lose_or_duplicate_rows(
    filled, monkeypatch, stop_before
):
    original_rows = collect_bronze(filled.bronze())
    original_create = files.Journal.create

    def create_or_fail(journal, *entry):
        if journal.folder.endswith(stop_before):
            raise RuntimeError("stopped on purpose")
        original_create(journal, *entry)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(files.Journal, "create", create_or_fail)
        archive.archive_cold_rows(filled, CLOCK)
    assert collect_bronze(archive.read_full_bronze(filled)) == original_rows
    assert collect_sorted(archive.archive_cold_rows(filled, CLOCK)) == EXPECTED_REPORT
    assert collect_bronze(archive.read_full_bronze(filled)) == original_rows


def test_archived_rows_are_preserved_after_import_into_emptied_history(spark, lake):
    recent_rows = [live_row("a", CUTOFF - hours * HOUR, 1.0) for hours in range(25)]
    ingestion.import_live(lake, make_df(spark, schemas.LIVE, recent_rows))
    ingestion.import_history(
        lake, make_df(spark, schemas.HISTORY, [("a", EPOCH, None, None)])
    )
    archive.archive_cold_rows(lake, CLOCK)
    assert lake.history.read().isEmpty()
    ingestion.import_history(
        lake, make_df(spark, schemas.HISTORY, [("b", CLOCK, 1.0, None)])
    )
    assert collect_sorted(archive.read_full_bronze(lake).history.select("coin_id")) == [
        ("a",),
        ("b",),
    ]
