"""Dashboard datasets, each computed from the gold table on the cluster."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from pricelake.functions import labels
from pricelake.functions.times import HOUR, epoch_micros, period_start
from pricelake.layers.gold import DEFAULT_RULES, GoldRules
from pricelake.operators.ranking import add_row_number
from pricelake.operators.winners import deduplicate
from pricelake.sources.scratch import materialize


def get_latest_per_asset(gold_df: DataFrame) -> DataFrame:
    """Return the full latest row for each asset, even if it is stale."""
    return deduplicate(gold_df, ["coin_id"], ["observed_at"])


def get_freshness(gold_df: DataFrame, rules: GoldRules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the latest event time (not run time), its label and the row count."""
    latest_observed_at = F.max("observed_at")
    return gold_df.agg(
        latest_observed_at.alias("latest_observed_at"),
        labels.clock_label(latest_observed_at, rules.zone_name).alias("sync_label"),
        count("*").alias("gold_rows"),
    )


def get_default_asset(df: DataFrame, preferred_id: str | None) -> DataFrame:
    """Return one row with ``preferred_id`` if present, else the lowest ID, or null if empty."""
    coin_id = col("coin_id")
    matched_id = F.max(when(coin_id == lit(preferred_id), coin_id))
    return df.agg(coalesce(matched_id, F.min(coin_id)).alias("coin_id"))


def list_assets(df: DataFrame, preferred_id: str | None) -> DataFrame:
    """Return the distinct assets, numbered alphabetically, with the default selection flagged."""
    assets = add_row_number(df.select("coin_id").distinct(), ["coin_id"], "row_no")
    is_default = col("coin_id") == get_default_asset(assets, preferred_id).scalar()
    return assets.withColumn("is_default", is_default)


def filter_by_asset(gold_df: DataFrame, coin_id: str | None) -> DataFrame:
    """Return the rows for ``coin_id``."""
    return gold_df.filter(col("coin_id") == lit(coin_id))


def get_asset_history(gold_df: DataFrame, coin_id: str | None) -> DataFrame:
    """Return one asset's rows, numbered chronologically, with the current quote flagged."""
    numbered_df = add_row_number(
        filter_by_asset(gold_df, coin_id), ["observed_at"], "row_no"
    )
    is_current = col("observed_at") == numbered_df.agg(F.max("observed_at")).scalar()
    return numbered_df.select(
        "row_no", *gold_df.columns, is_current.alias("is_current")
    )


def rank_by_recency(gold_df: DataFrame) -> DataFrame:
    """Number all gold rows by descending observation time."""
    numbered_df = add_row_number(gold_df, [desc("observed_at"), "coin_id"], "row_no")
    return numbered_df.select("row_no", *gold_df.columns)


def build_metric_cards(latest_df: DataFrame) -> DataFrame:
    """Return each asset's current metrics with their display labels."""
    return latest_df.select(
        "coin_id",
        labels.display_name("coin_id").alias("display_name"),
        "observed_at",
        "price",
        "pct_change_24h",
        "market_cap",
        labels.price_label("price").alias("price_label"),
        labels.change_label("pct_change_24h").alias("change_label"),
        labels.cap_label(col("market_cap")).alias("cap_label"),
    )


def unpivot_trend_series(gold_df: DataFrame) -> DataFrame:
    """Unpivot price and moving average for the trend chart: one row per asset, time and metric."""
    return gold_df.unpivot(
        ["coin_id", "observed_at"], ["price", "moving_avg_24h"], "metric", "usd"
    )


def downsample_for_chart(gold_df: DataFrame, period: timedelta = 6 * HOUR) -> DataFrame:
    """Keep each period's first, last, lowest and highest price (M4) to preserve the line's shape."""
    by_time = struct("observed_at", "price")
    by_price = struct("price", "observed_at")
    earliest_high = F.max(struct("price", -epoch_micros("observed_at"), "observed_at"))
    extrema = [F.min(by_time), F.max(by_time), F.min(by_price), earliest_high]
    points = array(*(struct(row["observed_at"], row["price"]) for row in extrema))
    return (
        gold_df.filter("price IS NOT NULL")
        .groupBy("coin_id", period_start("observed_at", period).alias("period_start"))
        .agg(array_distinct(points).alias("points"))
        .select(
            "coin_id", "period_start", inline("points").alias("observed_at", "price")
        )
        .select("coin_id", "observed_at", "period_start", "price")
    )


def dominance(latest_df: DataFrame) -> DataFrame:
    """Return two rows per asset: its own market cap and that of all other assets combined.

    Subtracting the largest cap from the total loses precision when the remainder is much smaller,
    so for that asset the other caps are summed directly.
    """
    market_caps = materialize(
        latest_df.selectExpr("coin_id", "coalesce(market_cap, 0D) AS own")
    )
    total_cap, largest_id = market_caps.selectExpr(
        "sum(own)", "max_by(coin_id, abs(own))"
    ).first()
    is_largest = col("coin_id") == lit(largest_id)
    remaining_cap = (
        market_caps.filter(~is_largest).selectExpr("coalesce(sum(own), 0D)").scalar()
    )
    stacked_df = market_caps.withColumns(
        {
            "name": labels.display_name("coin_id"),
            "others": when(is_largest, remaining_cap).otherwise(
                lit(total_cap) - col("own")
            ),
        }
    ).selectExpr(
        "coin_id",
        "own + others AS total",
        "stack(2, true, name, own, false, 'Others Combined', others)"
        " AS (is_selected, category, amount)",
    )
    return stacked_df.withColumn(
        "share_pct", expr("try_divide(100 * amount, total)")
    ).drop("total")


def rank_by_market_cap(latest_df: DataFrame) -> DataFrame:
    """Add ``cap_rank`` by descending market cap, with nulls last and ties broken by ``coin_id``."""
    return add_row_number(
        latest_df, [desc_nulls_last("market_cap"), "coin_id"], "cap_rank"
    )


def composition(latest_df: DataFrame, preferred_id: str | None) -> DataFrame:
    """Return the ranked bars of the market cap chart, with the selected asset highlighted."""
    ranked_df = rank_by_market_cap(
        latest_df.select("coin_id", "observed_at", "market_cap")
    )
    cap_billions = col("market_cap") / 1e9
    selected_id = get_default_asset(ranked_df, preferred_id).scalar()
    return ranked_df.select(
        "coin_id",
        "cap_rank",
        "observed_at",
        "market_cap",
        cap_billions.alias("market_cap_billions"),
        labels.billions_label(cap_billions).alias("bar_label"),
        labels.highlight_group(col("coin_id"), selected_id).alias("color_group"),
    )


def build_market_table(gold_df: DataFrame) -> DataFrame:
    """Return each asset's current metrics, market share and market cap rank."""
    metric_cols = ("observed_at", "price", "pct_change_24h", "market_cap")
    assets = gold_df.groupBy("coin_id").agg(
        F.max(struct(*metric_cols)).alias("newest"), count("*").alias("trend_rows")
    )
    ranked_df = rank_by_market_cap(assets.select("coin_id", "newest.*", "trend_rows"))
    total_cap = ranked_df.selectExpr("sum(market_cap)").scalar()
    return ranked_df.select(
        "coin_id",
        *metric_cols,
        "trend_rows",
        try_divide(100 * col("market_cap"), total_cap).alias("share_pct"),
        "cap_rank",
        ranked_df.selectExpr("max(observed_at)").scalar().alias("latest_observed_at"),
    )


def top_movers(latest_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and ``top_n`` losers relative to their moving average."""
    rank_window = Window.partitionBy("side").orderBy(
        expr("round(abs(pct_change_24h), 6)").desc(), "coin_id"
    )
    return (
        latest_df.filter("price > 0 AND pct_change_24h != 0")
        .withColumn("side", expr("IF(pct_change_24h > 0, 'gainer', 'loser')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("side", "place", "coin_id", "observed_at", "price", "pct_change_24h")
    )


@dataclass(frozen=True)
class DashboardPage:
    """Landing page datasets for one selected asset, derived from a single gold snapshot."""

    # Names of the methods that each return one dataset.
    FIGURES = (
        *("summary", "freshness", "assets", "cards", "history"),
        *("trend", "dominance", "composition", "market"),
    )

    gold: DataFrame
    latest: DataFrame
    selected: str | None
    rules: GoldRules

    @classmethod
    def open(
        cls,
        gold_df: DataFrame,
        selected: str | None = None,
        rules: GoldRules = DEFAULT_RULES,
    ) -> "DashboardPage":
        """Create a page for ``selected``, defaulting to the first asset if it is absent or None."""
        latest_df = materialize(get_latest_per_asset(gold_df))
        return cls(
            gold_df,
            latest_df,
            get_default_asset(latest_df, selected).first()["coin_id"],
            rules,
        )

    def freshness(self) -> DataFrame:
        return get_freshness(self.gold, self.rules)

    def assets(self) -> DataFrame:
        return list_assets(self.latest, self.selected)

    def cards(self) -> DataFrame:
        return build_metric_cards(filter_by_asset(self.latest, self.selected))

    def history(self) -> DataFrame:
        return get_asset_history(self.gold, self.selected)

    def trend(self) -> DataFrame:
        return unpivot_trend_series(filter_by_asset(self.gold, self.selected))

    def dominance(self) -> DataFrame:
        return filter_by_asset(dominance(self.latest), self.selected)

    def composition(self) -> DataFrame:
        return composition(self.latest, self.selected)

    def market(self) -> DataFrame:
        return build_market_table(self.gold)

    def summary(self) -> DataFrame:
        """Return the summary metrics as one row, or no rows if gold is empty."""
        selected_df = filter_by_asset(self.latest, self.selected)
        selected_cap = selected_df.select("market_cap").scalar()
        coin_id = col("coin_id")
        cap = col("market_cap")
        selected_id = lit(self.selected)
        ranks_higher = (
            (cap > selected_cap)
            | (cap.isNotNull() & selected_cap.isNull())
            | (cap.eqNullSafe(selected_cap) & (coin_id < selected_id))
        )
        sync_label = labels.clock_label(F.max("observed_at"), self.rules.zone_name)
        other_assets = self.latest.filter(coin_id != selected_id)
        metrics = {
            "assets": self.latest.selectExpr("count(*)"),
            "sync_label": self.latest.select(sync_label),
            "trend_rows": filter_by_asset(self.gold, self.selected).selectExpr(
                "count(*)"
            ),
            "others_cap": other_assets.selectExpr("coalesce(sum(market_cap), 0D)"),
            "cap_rank": self.latest.filter(ranks_higher).selectExpr("count(*) + 1"),
        }
        return selected_df.withColumns(
            {name: metric.scalar() for name, metric in metrics.items()}
        ).select(
            "coin_id",
            "assets",
            "sync_label",
            "trend_rows",
            "price",
            "pct_change_24h",
            "market_cap",
            "others_cap",
            "cap_rank",
        )
