"""Dashboard queries. When run against a lake, they read only the stored gold table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.layers import serving
from pricelake.plans import ingestion, refresh
from pricelake.queries import shared_sql as sql
from pricelake.queries.inputs import CLOCK, LEADER, open_tables, scratch_lake

_SYNC_LABEL_SQL = "strftime(max(observed_at), '%Y-%m-%d %I:%M %p WAT')"
_CAP_RANK_SQL = "row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id)"


def dashboard_page(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """Return the dashboard's home page summary metrics from a single stored version of gold."""
    stored_gold = open_tables(spark, folder).gold(clock).stored()
    return serving.DashboardPage.open(stored_gold, asset).summary()


DASHBOARD_PAGE_SQL = f"""
WITH gold AS ({sql.GOLD}),
latest AS (SELECT *, {_CAP_RANK_SQL} AS cap_rank FROM ({sql.latest_per_asset_sql("FROM gold")}))
SELECT coin_id,
       (SELECT count(*) FROM latest) AS assets,
       (SELECT {_SYNC_LABEL_SQL} FROM gold) AS sync_label,
       (SELECT count(*) FROM gold WHERE coin_id = own.coin_id) AS trend_rows,
       price, pct_change_24h, market_cap,
       (SELECT coalesce(sum(market_cap), 0) FROM latest WHERE coin_id != own.coin_id) AS others_cap,
       cap_rank
FROM latest own WHERE coin_id = ({sql.SELECTED_ASSET})
"""


def gold_newest_first(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Rank all gold rows by observation time, newest first."""
    return serving.rank_by_recency(open_tables(spark, folder).gold(clock).rows())


GOLD_NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY observed_at DESC, coin_id) AS row_no, * FROM ({sql.GOLD})
"""


def data_freshness(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return the latest observation time in gold as a timestamp and a display label."""
    return serving.get_freshness(open_tables(spark, folder).gold(clock).quotes())


DATA_FRESHNESS_SQL = f"""
SELECT max(observed_at) AS latest_observed_at, {_SYNC_LABEL_SQL} AS sync_label, count(*) gold_rows
FROM ({sql.GOLD})
"""


def asset_selector(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """List the assets in gold alphabetically and flag the default selection."""
    return serving.list_assets(open_tables(spark, folder).gold(clock).quotes(), asset)


ASSET_SELECTOR_SQL = f"""
SELECT coin_id, row_number() OVER (ORDER BY coin_id) AS row_no,
       coin_id = ({sql.SELECTED_ASSET}) AS is_default
FROM ({sql.LATEST})
"""


def selected_asset_history(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """Return the selected asset's 7-day history in time order, with the latest quote flagged."""
    gold = open_tables(spark, folder).gold(clock)
    selected_asset = serving.get_default_asset(gold.quotes(), asset).first()["coin_id"]
    return serving.get_asset_history(
        gold.of_asset(selected_asset).rows(), selected_asset
    )


SELECTED_ASSET_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY observed_at) AS row_no, *,
       observed_at = max(observed_at) OVER () AS is_current
FROM ({sql.GOLD}) WHERE coin_id = ({sql.SELECTED_ASSET})
"""


def asset_kpis(spark: SparkSession, folder: str, clock: datetime = CLOCK) -> DataFrame:
    """Return each asset's latest price, deviation and market cap with display labels."""
    return serving.build_metric_cards(open_tables(spark, folder).gold(clock).latest())


ASSET_KPIS_SQL = f"""
SELECT coin_id, {sql.DISPLAY_NAME} AS display_name, observed_at, price, pct_change_24h, market_cap,
       '$' || format('{{:,.2f}}', price) AS price_label,
       printf('%.2f', pct_change_24h) || '% (24h)' AS change_label,
       IF(market_cap > 0, '$' || format('{{:,}}', round_even(market_cap, 0)::BIGINT), 'N/A')
           AS cap_label
FROM ({sql.LATEST})
"""


def asset_trend_series(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Unpivot each asset's price and moving average to long format for the trend chart."""
    return serving.unpivot_trend_series(open_tables(spark, folder).gold(clock).rows())


ASSET_TREND_SERIES_SQL = f"""
SELECT coin_id, observed_at, unnest(['price', 'moving_avg_24h']) AS metric,
       unnest([price, moving_avg_24h]) AS usd
FROM ({sql.GOLD})
"""


def trend_chart_points(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Downsample each asset's 7-day price series, preserving peaks and troughs."""
    return serving.downsample_for_chart(open_tables(spark, folder).gold(clock).quotes())


TREND_CHART_POINTS_SQL = f"""
SELECT coin_id, observed_at, time_bucket(INTERVAL 6 HOUR, observed_at) AS period_start, price
FROM ({sql.GOLD}) WHERE price IS NOT NULL
WINDOW period AS (PARTITION BY coin_id, period_start)
QUALIFY 1 IN (row_number() OVER (period ORDER BY observed_at),
              row_number() OVER (period ORDER BY observed_at DESC),
              row_number() OVER (period ORDER BY price, observed_at),
              row_number() OVER (period ORDER BY price DESC, observed_at))
"""


def dominance_split(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Compute each asset's share of total market cap versus all other assets combined."""
    return serving.dominance(open_tables(spark, folder).gold(clock).latest_quotes())


DOMINANCE_SPLIT_SQL = f"""
WITH sides AS (
    SELECT coin_id, coalesce(market_cap, 0) AS own,
           coalesce(sum(market_cap) OVER (
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ), 0) AS rest
    FROM ({sql.LATEST})
)
SELECT coin_id, is_selected, IF(is_selected, {sql.DISPLAY_NAME}, 'Others Combined') AS category,
       IF(is_selected, own, rest) AS amount, 100 * amount / nullif(own + rest, 0) AS share_pct
FROM sides, (VALUES (true), (false)) choices(is_selected)
"""


def market_composition(
    spark: SparkSession,
    folder: str,
    clock: datetime = CLOCK,
    asset: str | None = LEADER,
) -> DataFrame:
    """Rank all assets by their latest market cap and highlight the selected asset."""
    latest_quotes = open_tables(spark, folder).gold(clock).latest_quotes()
    return serving.composition(latest_quotes, asset)


MARKET_COMPOSITION_SQL = f"""
SELECT coin_id, {_CAP_RANK_SQL} AS cap_rank, observed_at, market_cap,
       market_cap / 1e9 AS market_cap_billions,
       format('{{:,.1f}}', market_cap_billions) || 'B' AS bar_label,
       IF(coin_id = ({sql.SELECTED_ASSET}), {sql.DISPLAY_NAME}, 'Other Assets') AS color_group
FROM ({sql.LATEST})
"""


def top_movers(spark: SparkSession, folder: str, clock: datetime = CLOCK) -> DataFrame:
    """List the ten assets furthest above their moving average and the ten furthest below."""
    return serving.top_movers(open_tables(spark, folder).gold(clock).latest())


TOP_MOVERS_SQL = f"""
SELECT IF(pct_change_24h > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY side ORDER BY round(abs(pct_change_24h), 6) DESC, coin_id)::INT AS place,
       coin_id, observed_at, price, pct_change_24h
FROM ({sql.LATEST}) WHERE price > 0 AND pct_change_24h != 0
QUALIFY place <= 10
"""


def serve_last_good_gold(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Serve all assets from stored gold after refreshing with, then without, the quality gate."""
    tables = open_tables(spark, folder)
    lake = scratch_lake(spark)
    ingestion.import_live(lake, tables.live())
    refresh.refresh_gold(lake, clock, gate=False, bronze=lake.bronze())
    ingestion.import_history(lake, tables.history())
    bronze = lake.bronze()

    def refresh_and_serve(visit_no: int, gate: bool) -> DataFrame:
        refresh.refresh_gold(lake, clock, gate, bronze)
        return serving.build_market_table(lake.gold.read()).selectExpr(
            f"{visit_no} AS visit_no", "*"
        )

    return refresh_and_serve(1, gate=True).unionByName(refresh_and_serve(2, gate=False))


SERVE_LAST_GOOD_GOLD_SQL = f"""
WITH gate AS (
    SELECT count(*) = 0 AS is_open FROM ({sql.SILVER})
    WHERE coin_id IS NULL OR price IS NULL OR observed_at IS NULL
), whole AS ({sql.GOLD}), served AS (
    SELECT 1 AS visit_no, * FROM ({sql.trends_sql(sql.LIVE_SILVER, since="2024-01-24")})
    WHERE NOT (FROM gate)
    UNION ALL SELECT 1, * FROM whole WHERE (FROM gate)
    UNION ALL SELECT 2, * FROM whole
), latest AS (
    SELECT *, count(*) OVER asset AS trend_rows FROM served
    WINDOW asset AS (PARTITION BY visit_no, coin_id)
    QUALIFY observed_at = max(observed_at) OVER asset
)
SELECT visit_no, coin_id, observed_at, price, pct_change_24h, market_cap, trend_rows,
       100 * market_cap / nullif(sum(market_cap) OVER visit, 0) AS share_pct,
       row_number() OVER (visit ORDER BY market_cap DESC NULLS LAST, coin_id) AS cap_rank,
       max(observed_at) OVER visit AS latest_observed_at
FROM latest WINDOW visit AS (PARTITION BY visit_no)
"""
