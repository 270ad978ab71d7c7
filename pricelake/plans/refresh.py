"""Jobs that rebuild the gold table and run data quality checks."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelake import schemas
from pricelake.lake import Lake
from pricelake.layers import checks, gold, silver
from pricelake.layers.bronze import Bronze, filter_by_assets
from pricelake.plans.ingestion import replace_assets
from pricelake.sources import files, scratch

log = logging.getLogger(__name__)

CHECK_LOG_SCHEMA = schemas.schema(
    run_no=schemas.INT,
    layer=schemas.TEXT,
    column_name=schemas.TEXT,
    failures=schemas.LONG,
    outcome=schemas.TEXT,
    gold_rows=schemas.LONG,
)


@dataclass(frozen=True)
class CheckResult:
    """Result of a not-null check; ``failures`` is None if the check was skipped."""

    layer: str
    column_name: str
    failures: int | None

    @property
    def outcome(self) -> str:
        if self.failures is None:
            return "skipped"
        return "fail" if self.failures else "pass"


@dataclass(frozen=True)
class RefreshReport:
    """Check results and the final gold row count for one refresh."""

    checks: tuple[CheckResult, ...]
    gold_rows: int

    @property
    def passed(self) -> bool:
        return all(check.outcome == "pass" for check in self.checks)


def refresh_gold(
    lake: Lake, clock: datetime, gate: bool = True, bronze: Bronze | None = None
) -> RefreshReport:
    """Rebuild gold as of ``clock`` from the lake's bronze tables, and publish the silver view.

    If ``gate`` is set, a failed silver check leaves gold unchanged. Pass ``bronze`` to use other
    source rows; a view cannot track those, so none is published in that case.
    """
    bronze = bronze or _published_bronze(lake)
    build_gold = partial(gold.price_trends, bronze, clock, lake.rules)
    with scratch.scope():
        return replace_gold_with_checks(
            lake, checks.silver_failures(bronze.quotes()), build_gold, gate
        )


def replace_gold_with_checks(
    lake: Lake,
    silver_failures_df: DataFrame,
    build_gold: Callable[[], DataFrame],
    gate: bool,
    **metadata,
) -> RefreshReport:
    """Validate silver, then replace and validate gold unless the quality gate blocks it.

    All results are logged. A new gold table is not rolled back if it fails its own checks.
    """
    silver_checks, _ = _run_checks("silver", silver_failures_df)
    if gate and any(check.failures for check in silver_checks):
        gold_checks = [
            CheckResult("gold", name, None) for name in checks.REQUIRED_COLUMNS["gold"]
        ]
        gold_row_count = lake.gold.read().count()
    else:
        lake.gold.replace(build_gold(), **metadata)
        gold_checks, gold_row_count = _run_checks("gold", lake.gold.read())

    report = RefreshReport((*silver_checks, *gold_checks), gold_row_count)
    _log_report(lake, report)
    return report


def refresh_from_sound_rows(
    lake: Lake, clock: datetime, bronze: Bronze | None = None
) -> RefreshReport:
    """Quarantine rows with a missing timestamp or price, and rebuild gold from the valid rows."""
    bronze = bronze or _published_bronze(lake)
    lake.rejected_quotes.replace(bronze.unsound_rows())
    return refresh_gold(lake, clock, bronze=bronze.only_sound())


def restate_assets(
    lake: Lake, clock: datetime, assets_df: DataFrame, bronze: Bronze
) -> DataFrame:
    """Recompute gold for the given assets only, and return a before/after comparison."""
    before_df = filter_by_assets(lake.gold.read(), assets_df)
    with scratch.scope():
        source_dfs = (bronze.live.drop("total_volume", "fetched_at"), bronze.history)
        filtered_bronze = Bronze(
            *(scratch.materialize(filter_by_assets(df, assets_df)) for df in source_dfs)
        )
        replace_assets(
            lake.gold, assets_df, gold.price_trends(filtered_bronze, clock, lake.rules)
        )
    after_df = filter_by_assets(lake.gold.read(), assets_df)

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *silver.KEY,
            f"true AS in_{prefix}",
            f"price AS {prefix}_price",
            f"moving_avg_24h AS {prefix}_moving_avg",
        )

    presence_expr = (
        "CASE WHEN in_old THEN IF(in_new, 'both', 'old_only') ELSE 'new_only' END"
    )
    comparison_columns = ("old_price", "old_moving_avg", "new_price", "new_moving_avg")
    return (
        select_with_prefix(before_df, "old")
        .join(select_with_prefix(after_df, "new"), list(silver.KEY), "full")
        .withColumn("presence", expr(presence_expr))
        .select(*silver.KEY, "presence", *comparison_columns)
    )


def read_check_log(lake: Lake) -> DataFrame:
    """Return the logged check results from every refresh of this lake."""
    return lake.spark.read.schema(CHECK_LOG_SCHEMA).json(_log_folder(lake))


def _published_bronze(lake: Lake) -> Bronze:
    lake.publish_silver()
    return lake.bronze()


def _run_checks(layer: str, df: DataFrame) -> tuple[list[CheckResult], int]:
    null_counts = checks.count_nulls(df, checks.REQUIRED_COLUMNS[layer]).collect()
    return [
        CheckResult(layer, row.column_name, row.failures) for row in null_counts
    ], null_counts[0].checked_rows


def _log_folder(lake: Lake) -> str:
    return files.make_folder(lake.spark, f"{lake.root}/checks")


def _log_report(lake: Lake, report: RefreshReport) -> None:
    journal = files.Journal(lake.spark, _log_folder(lake))
    run_no = journal.length() + 1
    run_metadata = {"run_no": run_no, "gold_rows": report.gold_rows}
    entries = (
        run_metadata | asdict(check) | {"outcome": check.outcome}
        for check in report.checks
    )
    journal.create(run_no, "\n".join(map(json.dumps, entries)))
    for check in report.checks:
        if check.failures:
            log.warning(
                "%s.%s has %d nulls", check.layer, check.column_name, check.failures
            )
