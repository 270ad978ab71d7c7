"""Streaming alerts for prices that move outside a band around their moving average.

Each quote is evaluated against a trailing window, so a late-arriving quote can invalidate existing
alerts, but only for itself and the next 25 quotes. A small state table of quote counts per asset
and period identifies the periods containing those quotes and their lookback windows. Each
micro-batch reads only those periods and appends new, corrected and retracted alerts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lag, least, lit, nullif, when
from pyspark.sql.streaming import StreamingQuery

from pricelake import schemas
from pricelake.lake import Lake
from pricelake.layers import silver
from pricelake.layers.bronze import get_live_prices
from pricelake.operators.series import Series
from pricelake.sources.scratch import materialize
from pricelake.sources.versioned_table import VersionedTable
from pricelake.streaming import runner

ALERTS_SCHEMA = schemas.schema(
    coin_id=schemas.TEXT,
    observed_at=schemas.TIME,
    side=schemas.TEXT,
    price=schemas.DOUBLE,
    moving_avg=schemas.DOUBLE,
    deviation_pct=schemas.DOUBLE,
)
_COUNTS_SCHEMA = schemas.schema(
    coin_id=schemas.TEXT, period=schemas.DATE, quotes=schemas.LONG
)
_ALERT_EXPR = "IF(side IS NULL, NULL, struct(side, price, moving_avg))"
_PERIOD_KEY = ("coin_id", "period")


def alerts_table(lake: Lake) -> VersionedTable:
    """Return the table of active alerts. A null ``side`` is a tombstone that retracts an alert."""
    return lake.table_by_time(
        "market/alerts", ALERTS_SCHEMA, silver.KEY, stands_if="side IS NOT NULL"
    )


def state_tables(lake: Lake) -> tuple[VersionedTable, VersionedTable]:
    """Return the state tables: all quotes received, and quote counts per asset and period."""
    return (
        lake.table_by_time(
            "state/alert_prices", schemas.PRICES, silver.KEY, prefer=("price",)
        ),
        lake.table_by_asset(
            "state/alert_counts", _COUNTS_SCHEMA, _PERIOD_KEY, prefer=("quotes",)
        ),
    )


def maintain_alerts(
    lake: Lake, live_stream: DataFrame, band_pct: float = 5.0, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`alerts_table` up to date, retracting or correcting alerts on late quotes."""
    target_table, (prices_table, counts_table) = alerts_table(lake), state_tables(lake)
    preceding_rows = lake.rules.preceding_rows
    period = expr(prices_table.current().partitioning)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_prices_df = materialize(
            silver.deduplicate_prices(batch_df).withColumn("period", period)
        )
        prices_table.append(new_prices_df)
        periods_df = materialize(
            _affected_periods(
                new_prices_df, counts_table.read_offers(), preceding_rows + 1
            )
        )
        partitions = prices_table.parts_of(
            periods_df.selectExpr("period AS observed_at")
        )
        stored_prices_df = prices_table.read_offers(partitions).withColumn(
            "period", period
        )
        period_prices_df = materialize(
            stored_prices_df.join(periods_df, list(_PERIOD_KEY))
        )

        flagged_df = new_prices_df.withColumn("is_new", lit(True))
        combined_df = flagged_df.unionByName(period_prices_df, allowMissingColumns=True)
        evaluated_df = materialize(
            _reevaluate_alerts(
                Series.of(combined_df, ["price"]), preceding_rows, band_pct
            )
        )
        active_df = target_table.read(target_table.parts_of(evaluated_df)).selectExpr(
            *silver.KEY, f"{_ALERT_EXPR} AS stood"
        )
        comparison_df = evaluated_df.join(active_df, list(silver.KEY), "left")
        target_table.append(
            comparison_df.filter(f"{_ALERT_EXPR} IS DISTINCT FROM stood")
        )
        updated_periods = period_prices_df.filter("is_touched").groupBy(*_PERIOD_KEY)
        counts_table.append(
            updated_periods.agg(expr("count(DISTINCT observed_at) AS quotes"))
        )

    return runner.start(
        get_live_prices(live_stream), process_batch, lake.checkpoint("alerts"), every
    )


def _affected_periods(
    new_prices_df: DataFrame, counts_df: DataFrame, margin_rows: int
) -> DataFrame:
    """Return each asset's periods with new quotes, plus those within ``margin_rows`` quotes of them.

    ``counts_df`` need not include the new quotes, since undercounting only selects extra periods.
    """
    updated_periods_df = new_prices_df.selectExpr(
        *_PERIOD_KEY, "0L AS quotes", "true AS is_touched"
    )
    asc_window = Window.partitionBy("coin_id").orderBy("period")
    desc_window = Window.partitionBy("coin_id").orderBy(desc("period"))
    end_offset = col("through")
    start_offset = col("through") - col("quotes")
    rows_since_update = start_offset - F.max(when(col("is_touched"), end_offset)).over(
        asc_window
    )
    rows_until_update = (
        F.min(when(col("is_touched"), start_offset)).over(desc_window) - end_offset
    )
    return (
        updated_periods_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*_PERIOD_KEY)
        .agg(expr("max(quotes) AS quotes"), expr("bool_or(is_touched) AS is_touched"))
        .withColumn("through", F.sum("quotes").over(asc_window))
        .withColumn("distance", least(rows_since_update, rows_until_update))
        .filter(col("distance") < margin_rows)
        .select(*_PERIOD_KEY, "is_touched")
    )


def _reevaluate_alerts(
    prices: Series, preceding_rows: int, band_pct: float
) -> DataFrame:
    """Re-evaluate the quotes that new data can affect, setting ``side`` on those that alert.

    A quote alerts when it breaches the band and the previous quote did not breach the same side.
    """
    breach_side_sql = f"""CASE WHEN round(deviation_pct, 6) > {band_pct} THEN 'above'
                       WHEN round(deviation_pct, 6) < {-band_pct} THEN 'below' END"""

    def detect_breaches(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_affected = F.max("is_new").over(window.rowsBetween(-preceding_rows - 1, 0))
        return (
            df.withColumn(
                "moving_avg", avg("price").over(window.rowsBetween(-preceding_rows, 0))
            )
            .withColumn("is_affected", is_affected)
            .withColumn(
                "deviation_pct", expr("100 * (price - moving_avg) / moving_avg")
            )
            .withColumn("outside", expr(breach_side_sql))
            .withColumn("outside_before", lag("outside").over(window))
        )

    evaluated_df = (
        prices.trailing(preceding_rows + 1, detect_breaches)
        .rows()
        .filter("is_affected")
    )
    return evaluated_df.withColumn("side", nullif("outside", "outside_before")).select(
        ALERTS_SCHEMA.names
    )
