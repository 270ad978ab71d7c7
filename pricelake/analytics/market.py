"""Daily market metrics: dominance, ranks, turnover, a market index and index weights.

Each day has a row for every asset, so no step shuffles a whole day into one task. Daily totals
are aggregated and joined back by broadcast; their size is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    least,
    product,
    row_number,
    unix_date,
    zeroifnull,
)

from pricelake.analytics import daily
from pricelake.layers.bronze import HAS_TIME, normalize_live_quotes
from pricelake.operators.ranking import BLOCK_COL, add_row_number, sort_into_blocks
from pricelake.operators.winners import deduplicate


def compute_daily_dominance(caps: DataFrame) -> DataFrame:
    """Compute each asset's daily rank and share of the total market cap."""
    numbered = add_row_number(
        caps, ["quote_date", desc("market_cap"), "coin_id"], "row_no"
    )
    daily_totals = numbered.groupBy("quote_date").agg(
        expr("sum(market_cap) AS total_market_cap"), expr("min(row_no) AS first_row_no")
    )
    return numbered.join(broadcast(daily_totals), "quote_date").selectExpr(
        "quote_date",
        "coin_id",
        "market_cap",
        "total_market_cap",
        "100 * market_cap / total_market_cap AS share_pct",
        "row_no - first_row_no + 1 AS cap_rank",
    )


def find_top_rank_streaks(caps: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each asset's streaks of consecutive days in the ``top_n`` by market cap."""
    rank_window = Window.partitionBy("quote_date").orderBy(
        desc("market_cap"), "coin_id"
    )
    # Spark pushes this limit into every task, so only each task's top rows per day are shuffled.
    top_assets = caps.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {top_n}"
    )
    days_in_top_n = row_number().over(
        Window.partitionBy("coin_id").orderBy("quote_date")
    )
    return (
        top_assets.withColumn("stint", unix_date("quote_date") - days_in_top_n)
        .groupBy("coin_id", "stint")
        .agg(
            expr("min(quote_date) AS first_date"),
            expr("max(quote_date) AS last_date"),
            expr("count(*) AS day_count"),
            expr("min(rank) AS best_rank"),
        )
        .drop("stint")
    )


def compute_cap_weighted_index(
    closes: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked index weighted by each asset's previous-day market cap."""
    weight = col("before.market_cap")
    daily_growth = (
        daily.join_previous_day(closes)
        .filter("before.market_cap > 0")
        .groupBy("quote_date")
        .agg(
            expr("count(*) AS members"),
            (F.sum(weight * expr("price / before.price")) / F.sum(weight)).alias(
                "growth"
            ),
            expr("count_if(price > before.price) AS risers"),
            expr("count_if(price < before.price) AS fallers"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    level = base_level * product("growth").over(Window.orderBy("quote_date"))
    return daily_growth.select(
        "quote_date",
        "members",
        "growth",
        level.alias("index_level"),
        "risers",
        "fallers",
    )


def compute_turnover(live_quotes: DataFrame) -> DataFrame:
    """Compute each asset's daily volume as a percentage of its market cap and of total volume.

    Quoted volume is already a 24-hour total, so each day uses its latest quote instead of a sum.
    """
    valid_quotes = normalize_live_quotes(live_quotes, "total_volume").filter(
        f"{HAS_TIME} AND market_cap > 0 AND total_volume > 0"
    )
    order_cols = ["observed_at", "total_volume", "market_cap"]
    dated_quotes = daily.with_quote_date(valid_quotes).select(*daily.KEY, *order_cols)
    latest = deduplicate(dated_quotes, daily.KEY, order_cols)
    daily_totals = latest.groupBy("quote_date").agg(
        expr("sum(total_volume) AS day_volume")
    )
    return latest.join(broadcast(daily_totals), "quote_date").selectExpr(
        *daily.KEY,
        "total_volume",
        "market_cap",
        "100 * total_volume / market_cap AS turnover_pct",
        "100 * total_volume / day_volume AS volume_share_pct",
    )


def compute_capped_weights(
    caps: DataFrame, max_weight_multiple: float = 5.0
) -> DataFrame:
    """Compute daily index weights, capped at ``max_weight_multiple`` times the equal weight.

    Iteratively redistributing excess weight leaves the largest assets at the maximum weight and
    the rest scaled by a common factor. Each split point in the sorted market caps gives a candidate
    factor: the remaining weight divided by the cumulative market cap. The largest is the solution.
    """
    blocks = sort_into_blocks(caps, ["quote_date", "market_cap", "coin_id"])
    day_window = Window.partitionBy("quote_date")
    preceding_window = day_window.orderBy(BLOCK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Small enough to broadcast: at most one row per calendar day plus one per block.
    block_offsets = (
        blocks.groupBy("quote_date", BLOCK_COL)
        .agg(expr("count(*) AS assets"), expr("sum(market_cap) AS total"))
        .select(
            "quote_date",
            BLOCK_COL,
            F.sum("assets").over(day_window).alias("day_assets"),
            zeroifnull(F.sum("assets").over(preceding_window)).alias("assets_before"),
            zeroifnull(F.sum("total").over(preceding_window)).alias("total_before"),
        )
    )

    running_window = Window.partitionBy("quote_date", BLOCK_COL).orderBy("market_cap")
    max_weight = max_weight_multiple / col("day_assets")
    num_capped = expr("day_assets - assets_before") - count("*").over(running_window)
    factor = (1 - num_capped * max_weight) / (
        col("total_before") + F.sum("market_cap").over(running_window)
    )
    daily_factors = (
        blocks.join(broadcast(block_offsets), ["quote_date", BLOCK_COL])
        .withColumn("factor", factor)
        .groupBy("quote_date", "day_assets")
        .agg(expr("max(factor) AS factor"), expr("sum(market_cap) AS day_total"))
    )
    return blocks.join(broadcast(daily_factors), "quote_date").select(
        "quote_date",
        "coin_id",
        expr("market_cap / day_total AS raw_weight"),
        least(max_weight, expr("factor * market_cap")).alias("capped_weight"),
    )


def compute_concentration(caps: DataFrame) -> DataFrame:
    """Compute daily market concentration metrics.

    ``herfindahl`` is the sum of squared market shares. Its inverse, ``effective_assets``, is the
    number of equally sized assets that would give the same concentration.
    """
    return (
        caps.groupBy("quote_date")
        .agg(
            expr("count(*) AS assets"),
            expr("sum(market_cap) AS total_market_cap"),
            expr("100 * max(market_cap) / sum(market_cap) AS largest_share_pct"),
            expr("sum(pow(market_cap, 2)) / pow(sum(market_cap), 2) AS herfindahl"),
        )
        .withColumn("effective_assets", expr("1 / herfindahl"))
    )
