"""Per-asset metrics from daily closes: performance, peg stability and supply shifts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, lag, median


def compute_performance(
    closes: DataFrame, as_of_date: date, periods: Sequence[int] = (1, 7, 30, 90, 365)
) -> DataFrame:
    """Compute each asset's change over ``periods`` (in days) and drawdown from its highest close.

    Closes flagged ``is_spike`` are counted but excluded from the other metrics. A missing close
    falls back to the latest earlier one within a seventh of the period. The change is null if
    either endpoint has no price, as for a new or inactive asset.
    """

    def price_as_of_sql(days_ago: int, period: int) -> str:
        within_tolerance = f"age BETWEEN {days_ago} AND {days_ago + period // 7}"
        return f"min_by(price, age) FILTER (WHERE NOT is_spike AND {within_tolerance})"

    change_cols = (
        expr(
            f"100 * ({price_as_of_sql(0, n)} / {price_as_of_sql(n, n)} - 1) AS change_{n}d_pct"
        )
        for n in periods
    )
    latest_price = "min_by(price, age) FILTER (WHERE NOT is_spike)"
    high_price = "max(price) FILTER (WHERE NOT is_spike)"
    return (
        closes.withColumn("age", expr(f"datediff(DATE'{as_of_date}', quote_date)"))
        .filter("age >= 0")
        .groupBy("coin_id")
        .agg(
            expr("max(quote_date) FILTER (WHERE NOT is_spike) AS last_close_date"),
            expr(f"{latest_price} AS price"),
            *change_cols,
            expr(f"{high_price} AS high_price"),
            expr(f"100 * (1 - {latest_price} / {high_price}) AS below_high_pct"),
            expr("count_if(is_spike) AS spikes"),
        )
    )


def compute_peg_stability(
    closes: DataFrame, band_pct: float = 1.0, min_share: float = 0.8, min_days: int = 30
) -> DataFrame:
    """Detect pegged assets and measure how far each deviates from its peg.

    No list of pegged assets is needed. The peg is inferred as the median close, and an asset is
    pegged if at least ``min_share`` of its closes lie within ``band_pct`` of it. Closes flagged
    ``is_spike`` are counted but excluded from the other metrics.
    """
    deviation = expr("abs(100 * (price - peg_price) / peg_price)")
    return (
        closes.withColumn("price", expr("IF(is_spike, NULL, price)"))
        .withColumn("peg_price", median("price").over(Window.partitionBy("coin_id")))
        .withColumn("deviation", deviation)
        .withColumn("is_off", expr(f"round(deviation, 6) > {band_pct}"))
        .groupBy("coin_id", "peg_price")
        .agg(
            expr("count(price) AS days"),
            expr("count_if(is_off) AS days_off_peg"),
            expr("avg(deviation) AS mean_deviation_pct"),
            expr("max(deviation) AS worst_deviation_pct"),
            expr("max(quote_date) FILTER (WHERE is_off) AS last_off_peg_date"),
            expr("count_if(is_spike) AS spikes"),
        )
        .filter(f"days >= {min_days} AND days - days_off_peg >= {min_share} * days")
    )


def detect_supply_shifts(
    closes: DataFrame, min_pct: float = 5.0, days: int = 3
) -> DataFrame:
    """Detect sustained level shifts in each asset's implied supply (market cap / price).

    Every value in the ``days`` starting at the shift must differ by at least ``min_pct`` from every
    value in the preceding ``days``, so errors lasting a day or two are ignored. ``is_confirmed``
    indicates whether both windows are complete.
    """
    window = Window.partitionBy("coin_id").orderBy("quote_date")
    direction = f"""CASE
        WHEN round(try_divide(array_min(new), array_max(old)), 9) >= {(100 + min_pct) / 100}D
            THEN 'issue'
        WHEN round(try_divide(array_max(new), array_min(old)), 9) <= {(100 - min_pct) / 100}D
            THEN 'burn' END"""
    window_cols = {
        "previous_date": lag("quote_date").over(window),
        "previous_supply": lag("supply").over(window),
        "old": collect_list("supply").over(window.rowsBetween(-days, -1)),
        "new": collect_list("supply").over(window.rowsBetween(0, days - 1)),
    }
    return (
        closes.withColumn("supply", expr("market_cap / price"))
        .withColumns(window_cols)
        .selectExpr(
            "coin_id",
            "quote_date",
            "previous_date",
            f"{direction} AS direction",
            "previous_supply",
            "supply",
            "100 * (try_divide(supply, previous_supply) - 1) AS change_pct",
            f"size(old) + size(new) = {2 * days} AS is_confirmed",
        )
        .filter("direction IS NOT NULL")
    )
