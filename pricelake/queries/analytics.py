"""Per-asset and market-wide analytics queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import (
    assets,
    backtest,
    candles,
    daily,
    filling,
    market,
    risk,
    similarity,
    trends,
)
from pricelake.functions.times import DAY
from pricelake.layers import gold, silver
from pricelake.layers.bronze import normalize_history_quotes
from pricelake.operators.series import Series
from pricelake.queries import shared_sql as sql
from pricelake.queries.inputs import CLOCK, LEADER, open_tables


def _load_valid_series(
    spark: SparkSession, folder: str, with_caps: bool = False
) -> Series:
    return silver.build_valid_series(open_tables(spark, folder).bronze(), with_caps)


def _daily_market_caps(spark: SparkSession, folder: str) -> DataFrame:
    return _load_valid_series(spark, folder, with_caps=True).summarize(
        daily.market_caps
    )


def _closes_with_spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    quotes_df = open_tables(spark, folder).quotes()
    return daily.flag_price_spikes(daily.get_daily_closes(quotes_df.drop("market_cap")))


def _return_profiles(spark: SparkSession, folder: str, clock: datetime) -> DataFrame:
    return similarity.build_return_profiles(
        open_tables(spark, folder).bronze(), (clock - DAY).date()
    )


def fill_missing_market_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing market caps from the supply implied by the last complete quote."""
    return filling.impute_market_caps(_load_valid_series(spark, folder, with_caps=True))


FILL_MISSING_MARKET_CAPS_SQL = f"""
WITH quotes AS ({sql.VALID_SERIES})
SELECT bare.coin_id, bare.observed_at, bare.price, basis.observed_at AS basis_at,
       bare.price * basis.market_cap / basis.price AS estimated_cap
FROM (FROM quotes WHERE coalesce(market_cap, 0) <= 0) bare
ASOF LEFT JOIN (FROM quotes WHERE market_cap > 0) basis
    ON bare.coin_id = basis.coin_id AND bare.observed_at > basis.observed_at
"""


def hourly_price_grid(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Resample the last week to an hourly grid, forward-filling each asset's last quote."""
    return filling.resample_prices(
        open_tables(spark, folder).bronze(), clock - 7 * DAY, clock
    )


HOURLY_PRICE_GRID_SQL = f"""
WITH quotes AS ({sql.VALID_SERIES}), grid AS (
    SELECT coin_id, unnest(generate_series(
               TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)) AS grid_at
    FROM (SELECT DISTINCT coin_id FROM quotes)
)
SELECT grid.coin_id, grid_at, observed_at AS quoted_at, price, market_cap,
       observed_at < grid_at - INTERVAL 2 HOUR AS is_stale
FROM grid ASOF JOIN quotes ON grid.coin_id = quotes.coin_id AND grid_at >= observed_at
"""


def moving_average_true_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Average each asset's price over a 24-hour range window rather than a 25-row window."""
    return trends.compute_rolling_24h_average(_load_valid_series(spark, folder))


MOVING_AVERAGE_TRUE_24H_SQL = f"""
SELECT coin_id, observed_at, price,
       count(*) OVER span AS quotes_24h, avg(price) OVER span AS avg_price_24h
FROM ({sql.VALID_SERIES})
WINDOW span AS (PARTITION BY coin_id ORDER BY observed_at RANGE INTERVAL 24 HOUR PRECEDING)
"""


def price_change_true_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each quote's percent change from the price as of 24 hours earlier."""
    return trends.compute_price_change(_load_valid_series(spark, folder))


PRICE_CHANGE_TRUE_24H_SQL = f"""
WITH quotes AS ({sql.VALID_SERIES})
SELECT own.coin_id, own.observed_at, own.price,
       IF(base.observed_at >= own.observed_at - INTERVAL 2 DAY, base.observed_at, NULL) AS base_at,
       IF(base_at IS NULL, NULL, base.price) AS base_price,
       100 * (own.price - base_price) / base_price AS change_pct
FROM quotes own ASOF LEFT JOIN quotes base
    ON own.coin_id = base.coin_id AND own.observed_at - INTERVAL 24 HOUR >= base.observed_at
"""


def exponential_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exponential moving average (span 25) over each asset's full series."""
    return trends.compute_ema(_load_valid_series(spark, folder))


def average_crossovers(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Detect when a price crosses its moving average within the one-week serving window."""
    trend_series = gold.compute_served_trends(
        gold.get_working_set(open_tables(spark, folder).bronze(), clock), clock
    )
    return gold.DEFAULT_RULES.in_local_time(
        trends.detect_crossovers(trend_series), "previous_at"
    )


AVERAGE_CROSSOVERS_SQL = f"""
SELECT coin_id, observed_at, lag(observed_at) OVER in_order AS previous_at,
       IF(pct_change_24h > 0, 'up', 'down') AS direction, price, moving_avg_24h
FROM ({sql.GOLD}) WHERE price > 0 AND abs(pct_change_24h) >= 1e-9
WINDOW in_order AS (PARTITION BY coin_id ORDER BY observed_at)
QUALIFY sign(pct_change_24h) != lag(sign(pct_change_24h)) OVER in_order
"""


def trend_line_forecast(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Fit a log-linear trend to each asset's last seven days and forecast one day ahead."""
    bronze = open_tables(spark, folder).bronze()
    last_week_series = silver.build_valid_series(
        bronze, start=clock - 7 * DAY, end=clock
    )
    return last_week_series.summarize(
        lambda quotes_df: trends.fit_trend_lines(quotes_df, clock)
    )


TREND_LINE_FORECAST_SQL = f"""
WITH points AS (
    SELECT coin_id, ln(price) AS y,
           (epoch_us(observed_at) - epoch_us(TIMESTAMP '2024-01-31')) / 8.64e10 AS x
    FROM ({sql.VALID_SERIES})
)
SELECT coin_id, count(*) AS quotes, exp(regr_slope(y, x)) AS daily_growth,
       exp(regr_intercept(y, x)) AS fitted_price,
       exp(regr_intercept(y, x) + regr_slope(y, x)) AS forecast_price
FROM points WHERE x >= -7 AND x < 0 GROUP BY coin_id HAVING count(*) >= 24
"""


def daily_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the merged series into daily open, high, low and close (OHLC) prices."""
    return _load_valid_series(spark, folder, with_caps=True).summarize(
        candles.daily_candles
    )


DAILY_CANDLES_SQL = f"""
SELECT coin_id, observed_at::DATE AS quote_date, arg_min(price, observed_at) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       arg_max(price, observed_at) AS close_price,
       avg(price) AS avg_price, count(*) AS quotes,
       arg_max_null(market_cap, observed_at) AS close_market_cap
FROM ({sql.VALID_SERIES}) GROUP BY ALL
"""


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's daily log return and annualized 30-day rolling volatility."""
    return risk.compute_rolling_volatility(
        daily.compute_log_returns(open_tables(spark, folder).quotes())
    )


ROLLING_VOLATILITY_SQL = f"""
SELECT * REPLACE (IF(volatility < 1e-9, 0, volatility) AS volatility)
FROM (
    SELECT *, count(*) OVER span AS returns_30d,
           stddev_samp(log_return) OVER span * sqrt(365) AS volatility
    FROM ({sql.RETURNS})
    WINDOW span AS (PARTITION BY coin_id ORDER BY quote_date RANGE INTERVAL 29 DAY PRECEDING)
)
"""


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's maximum peak-to-trough drawdown and its recovery timestamp, if any."""
    return risk.max_drawdown(_load_valid_series(spark, folder))


MAX_DRAWDOWN_SQL = f"""
WITH quotes AS (
    SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY observed_at) AS peak
    FROM ({sql.VALID_SERIES})
), troughs AS (
    SELECT coin_id, peak AS peak_price, observed_at AS trough_at, price AS trough_price FROM quotes
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY price / peak, observed_at) = 1
)
SELECT coin_id, min(observed_at) FILTER (price = peak_price) AS peak_at, peak_price,
       trough_at, trough_price, 100 * (1 - trough_price / peak_price) AS drawdown_pct,
       min(observed_at) FILTER (
           trough_price < peak_price AND observed_at > trough_at AND price >= peak_price
       ) AS recovered_at
FROM troughs JOIN quotes USING (coin_id)
GROUP BY coin_id, peak_price, trough_at, trough_price
"""


def leader_beta(spark: SparkSession, folder: str, asset: str = LEADER) -> DataFrame:
    """Compute the beta and correlation of each asset's daily returns against the market leader."""
    return risk.compute_beta(
        daily.compute_log_returns(open_tables(spark, folder).quotes()), asset
    )


LEADER_BETA_SQL = f"""
WITH returns AS ({sql.RETURNS})
SELECT own.coin_id, count(*) AS paired_days,
       covar_pop(own.log_return, leader.log_return) / nullif(var_pop(leader.log_return), 0) AS beta,
       covar_pop(own.log_return, leader.log_return)
           / nullif(stddev_pop(own.log_return) * stddev_pop(leader.log_return), 0) AS correlation
FROM returns own JOIN (FROM returns WHERE coin_id = 'korvanite') leader USING (quote_date)
GROUP BY own.coin_id HAVING count(*) >= 30
"""


def period_returns(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Compute each asset's returns over 1, 7, 30, 90 and 365 days, and its drawdown from peak."""
    return assets.compute_performance(
        _closes_with_spike_flags(spark, folder), (clock - DAY).date()
    )


_MARKED_CLOSES_SQL = f"""
SELECT coin_id, quote_date,
       price > 4 * around[len(around) // 2 + 1] OR 4 * price < around[(len(around) + 1) // 2]
           AS is_spike,
       IF(is_spike, NULL, price) AS close
FROM (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY coin_id ORDER BY quote_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) around
    FROM ({sql.CLOSES}))
"""

_CHANGES_SQL = ", ".join(f"""100 * (arg_min(close, age) FILTER (age <= {n // 7})
               / arg_min(close, age) FILTER (age BETWEEN {n} AND {n + n // 7}) - 1)
        AS change_{n}d_pct""" for n in (1, 7, 30, 90, 365))

PERIOD_RETURNS_SQL = f"""
SELECT coin_id, max(quote_date) FILTER (NOT is_spike) AS last_close_date,
       arg_min(close, age) AS price, {_CHANGES_SQL}, max(close) AS high_price,
       100 * (1 - price / high_price) AS below_high_pct, count(*) FILTER (is_spike) AS spikes
FROM (SELECT *, DATE '2024-01-30' - quote_date AS age FROM ({_MARKED_CLOSES_SQL}))
WHERE age >= 0 GROUP BY coin_id
"""


def peg_health(spark: SparkSession, folder: str) -> DataFrame:
    """Identify assets that appear to be pegged and compute their peg stability metrics."""
    return assets.compute_peg_stability(_closes_with_spike_flags(spark, folder))


PEG_HEALTH_SQL = f"""
WITH closes AS ({_MARKED_CLOSES_SQL}), compared AS (
    SELECT *, abs(100 * (close - peg_price) / peg_price) AS deviation,
           round(deviation, 6) > 1 AS is_off
    FROM closes
    JOIN (SELECT coin_id, median(close) AS peg_price FROM closes GROUP BY coin_id) USING (coin_id)
)
SELECT coin_id, peg_price, count(close) AS days, count(*) FILTER (is_off) AS days_off_peg,
       avg(deviation) AS mean_deviation_pct, max(deviation) AS worst_deviation_pct,
       max(quote_date) FILTER (is_off) AS last_off_peg_date, count(*) FILTER (is_spike) AS spikes
FROM compared GROUP BY coin_id, peg_price
HAVING count(close) >= 30 AND 5 * days_off_peg <= count(close)
"""


def supply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect issuance and burn days from the supply implied by each asset's market cap and price."""
    tables = open_tables(spark, folder)
    quotes_df = tables.quotes().unionByName(
        normalize_history_quotes(tables.bridged_history())
    )
    return assets.detect_supply_shifts(
        daily.get_daily_closes(quotes_df.filter("market_cap > 0"))
    )


SUPPLY_CHANGES_SQL = f"""
WITH supplies AS (
    SELECT coin_id, observed_at::DATE AS quote_date, market_cap / price AS supply
    FROM ({sql.quotes_sql(history="(FROM bronze_history UNION ALL FROM bridged_history)")})
    WHERE price > 0 AND market_cap > 0 AND observed_at > TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, quote_date
        ORDER BY observed_at DESC, data_source DESC, price DESC, market_cap DESC) = 1
)
SELECT coin_id, quote_date, lag(quote_date) OVER in_order AS previous_date,
       CASE WHEN round(min(supply) OVER later / max(supply) OVER earlier, 9) >= 1.05 THEN 'issue'
            WHEN round(max(supply) OVER later / min(supply) OVER earlier, 9) <= 0.95 THEN 'burn'
       END AS direction,
       lag(supply) OVER in_order AS previous_supply, supply,
       100 * (supply / previous_supply - 1) AS change_pct,
       count(*) OVER earlier + count(*) OVER later = 6 AS is_confirmed
FROM supplies
WINDOW in_order AS (PARTITION BY coin_id ORDER BY quote_date),
       earlier AS (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       later AS (in_order ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
QUALIFY direction IS NOT NULL
"""


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a moving-average crossover strategy against buy-and-hold for each asset."""
    return backtest.backtest_crossover_strategy(_load_valid_series(spark, folder))


CROSSOVER_BACKTEST_SQL = f"""
WITH quotes AS (
    SELECT *, price / avg(price) OVER (in_order ROWS 24 PRECEDING) - 1 AS deviation,
           lead(price) OVER in_order AS fill
    FROM ({sql.VALID_SERIES}) WINDOW in_order AS (PARTITION BY coin_id ORDER BY observed_at)
), crossings AS (
    SELECT * FROM quotes WHERE abs(deviation) >= 1e-11
    QUALIFY sign(deviation) != lag(sign(deviation)) OVER (PARTITION BY coin_id ORDER BY observed_at)
), deals AS (
    SELECT coin_id, fill AS bought, lead(fill) OVER (PARTITION BY coin_id ORDER BY observed_at) sold
    FROM crossings QUALIFY deviation > 0 AND fill IS NOT NULL
), ends AS (
    SELECT coin_id, arg_max(price, observed_at) AS last_price,
           ln(last_price / arg_min(price, observed_at)) AS held
    FROM quotes GROUP BY coin_id
), totals AS (
    SELECT coin_id, held, count(bought) AS trades,
           count(*) FILTER (coalesce(sold, last_price) > bought) AS winning_trades,
           coalesce(sum(ln(coalesce(sold, last_price) / bought)), 0) AS traded
    FROM ends LEFT JOIN deals USING (coin_id) GROUP BY coin_id, held
)
SELECT coin_id, trades, winning_trades, IF(abs(traded) < 1e-9, 0, traded) AS strategy_log_return,
       IF(abs(held) < 1e-9, 0, held) AS hold_log_return,
       IF(abs(traded - held) < 1e-9, 0, traded - held) AS excess_log_return
FROM totals
"""


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market cap concentration metrics, including the Herfindahl index."""
    return market.compute_concentration(_daily_market_caps(spark, folder))


MARKET_CONCENTRATION_SQL = f"""
WITH shares AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY quote_date) AS part
    FROM ({sql.DAILY_CAPS})
)
SELECT quote_date, count(*) AS assets, sum(market_cap) AS total_market_cap,
       100 * max(part) AS largest_share_pct, sum(part * part) AS herfindahl,
       1 / herfindahl AS effective_assets
FROM shares GROUP BY quote_date
"""


def dominance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's daily rank and share of the total market cap."""
    return market.compute_daily_dominance(_daily_market_caps(spark, folder))


DOMINANCE_HISTORY_SQL = f"""
SELECT *, sum(market_cap) OVER (PARTITION BY quote_date) AS total_market_cap,
       100 * market_cap / total_market_cap AS share_pct,
       row_number() OVER (PARTITION BY quote_date ORDER BY market_cap DESC, coin_id) AS cap_rank
FROM ({sql.DAILY_CAPS})
"""


def top_ten_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Find each asset's streaks of consecutive days in the top ten by market cap."""
    return market.find_top_rank_streaks(_daily_market_caps(spark, folder))


TOP_TEN_STINTS_SQL = f"""
WITH top AS (
    SELECT *,
           quote_date - row_number() OVER (PARTITION BY coin_id ORDER BY quote_date)::INT AS stint
    FROM ({DOMINANCE_HISTORY_SQL}) WHERE cap_rank <= 10
)
SELECT coin_id, min(quote_date) AS first_date, max(quote_date) AS last_date,
       count(*) AS day_count, min(cap_rank)::INT AS best_rank
FROM top GROUP BY coin_id, stint
"""


def cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chain-linked daily cap-weighted index, with advance and decline counts."""
    return market.compute_cap_weighted_index(
        daily.get_daily_closes(open_tables(spark, folder).quotes())
    )


CAP_WEIGHTED_INDEX_SQL = f"""
WITH closes AS ({sql.CLOSES}), days AS (
    SELECT today.quote_date, count(*) AS members,
           weighted_avg(today.price / before.price, before.market_cap) AS growth,
           count(*) FILTER (today.price > before.price) AS risers,
           count(*) FILTER (today.price < before.price) AS fallers
    FROM closes today JOIN closes before
        ON before.coin_id = today.coin_id AND before.quote_date + 1 = today.quote_date
    WHERE before.market_cap > 0 GROUP BY ALL
)
SELECT quote_date, members, growth, 100 * product(growth) OVER (ORDER BY quote_date) AS index_level,
       risers, fallers
FROM days
"""


def daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's daily volume as a percentage of its market cap and of total volume."""
    return market.compute_turnover(open_tables(spark, folder).live())


DAILY_TURNOVER_SQL = """
WITH closing AS (
    SELECT coin_id, make_timestamp(timestamp_s * 1000000)::DATE quote_date, total_volume, market_cap
    FROM bronze_live WHERE timestamp_s > 0 AND market_cap > 0 AND total_volume > 0
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, quote_date
        ORDER BY timestamp_s DESC, total_volume DESC, market_cap DESC) = 1
)
SELECT *, 100 * total_volume / market_cap AS turnover_pct,
       100 * total_volume / sum(total_volume) OVER (PARTITION BY quote_date) AS volume_share_pct
FROM closing
"""


def capped_dominance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily index weights from market caps, capped at five times the equal weight."""
    return market.compute_capped_weights(_daily_market_caps(spark, folder))


CAPPED_DOMINANCE_WEIGHTS_SQL = f"""
WITH shares AS (
    SELECT quote_date, coin_id, cap_rank, market_cap / total_market_cap AS raw_weight,
           5 / count(*) OVER (PARTITION BY quote_date) AS ceiling
    FROM ({DOMINANCE_HISTORY_SQL})
), trials AS (
    SELECT *, (1 - (cap_rank - 1) * ceiling)
              / sum(raw_weight) OVER (PARTITION BY quote_date ORDER BY cap_rank DESC) AS factor
    FROM shares
), factors AS (
    SELECT quote_date, arg_min(factor, cap_rank) AS factor
    FROM trials WHERE factor * raw_weight <= ceiling GROUP BY quote_date
)
SELECT quote_date, coin_id, raw_weight, least(ceiling, factor * raw_weight) AS capped_weight
FROM shares JOIN factors USING (quote_date)
"""


def comovement_groups(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Group highly correlated assets, such as wrapped tokens that are double-counted in totals."""
    return similarity.group_correlated_assets(_return_profiles(spark, folder, clock))


def similar_assets(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Find each asset's five nearest neighbours by similarity of recent daily returns."""
    return similarity.find_similar_assets(_return_profiles(spark, folder, clock))
