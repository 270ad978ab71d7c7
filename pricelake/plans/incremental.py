"""Refresh gold incrementally from new live rows, without rescanning the full history.

Gold depends only on the one-week serving window plus a few lookback rows per asset, and the silver
checks only on the rows that fail them. Both sets are persisted, and new rows are merged into them.
They are rebuilt from bronze only when they may be incomplete: on the first run, after the history
table has changed, or if the clock has moved backwards.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.functions.times import as_utc, timestamp_literal
from pricelake.lake import Lake
from pricelake.layers import checks, gold, silver
from pricelake.layers.bronze import Bronze, normalize_live_quotes
from pricelake.operators.series import Series, Lookback
from pricelake.plans import refresh
from pricelake.sources import scratch


def update_gold(
    lake: Lake,
    read_bronze: Callable[[], Bronze],
    clock: datetime,
    gate: bool,
    batch_df: DataFrame | None = None,
    full_refresh: bool = False,
) -> refresh.RefreshReport:
    """Run the incremental equivalent of :func:`refresh.refresh_gold` on new live rows.

    New rows come from the hourly partitions recorded by appends since the last run, plus the
    optional ``batch_df``, which may duplicate earlier rows. Nothing else is listed or read unless a
    full refresh is required or ``full_refresh`` is set. New rows are still merged while the quality
    gate blocks gold updates, so the first passing run catches up.
    """
    rules = lake.rules
    inputs_table = lake.gold_inputs
    failures_table = lake.silver_failures
    checkpoint = inputs_table.current().notes
    now = as_utc(clock)
    dependencies = {"history": lake.history.current().number, "rules": repr(rules)}
    progress = {"appends": lake.live.appends(), "gold": lake.gold.current().number}
    can_resume = (
        dependencies.items() <= checkpoint.items()
        and datetime.fromisoformat(checkpoint["clock"]) <= now
    )

    with scratch.scope():
        if can_resume and not full_refresh:
            new_df = normalize_live_quotes(lake.live.read_since(checkpoint["appends"]))
            if batch_df is not None:
                new_df = new_df.unionByName(normalize_live_quotes(batch_df))
            failures_table.replace(
                checks.update_silver_failures(
                    failures_table.read(), new_df, lambda: read_bronze().quotes()
                )
            )
            in_serving_window = col("observed_at") >= timestamp_literal(
                rules.served_from(now)
            )
            lookback = Lookback(in_serving_window, rules.preceding_rows)
            retention_set = Series.of(
                inputs_table.read().unionByName(new_df),
                silver.PREFERENCE,
                warm_up=lookback,
            )
        else:
            bronze = read_bronze()
            failures_table.replace(checks.silver_failures(bronze.quotes()))
            retention_set = gold.get_retention_set(bronze, now, rules)
        inputs_table.replace(
            retention_set.rows(), clock=now.isoformat(), **dependencies, **progress
        )

    def build_gold() -> DataFrame:
        series = Series.of(inputs_table.read(), silver.PREFERENCE)
        return gold.to_gold_table(gold.compute_served_trends(series, now, rules), rules)

    return refresh.replace_gold_with_checks(
        lake, failures_table.read(), build_gold, gate, incremental=True
    )


def was_gold_superseded(lake: Lake) -> bool:
    """Return whether a non-incremental job has replaced gold since the last :func:`update_gold`."""
    current_version = lake.gold.current()
    last_seen_number = lake.gold_inputs.current().notes.get("gold")
    return current_version.number != last_seen_number and not current_version.notes.get(
        "incremental"
    )
