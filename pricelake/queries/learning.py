"""Machine learning queries. The reference SQL covers only columns that are not model outputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import daily
from pricelake.functions.times import DAY
from pricelake.layers.bronze import get_live_prices
from pricelake.learning import anomalies, behaviour, direction, regimes, volatility
from pricelake.operators.series import Series
from pricelake.queries import shared_sql as sql
from pricelake.queries.inputs import CLOCK, open_tables


def next_move_direction(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Predict the probability that an asset's next live quote is higher; test on the last two days."""
    price_series = Series.of(
        get_live_prices(open_tables(spark, folder).live()), ["price"]
    )
    return direction.predict_direction(price_series, split=clock - 2 * DAY)


NEXT_MOVES_SQL = f"""
SELECT coin_id, observed_at,
       lead(price) OVER (PARTITION BY coin_id ORDER BY observed_at) > price AS went_up
FROM ({sql.LIVE_PRICES}) QUALIFY went_up IS NOT NULL AND observed_at >= TIMESTAMP '2024-01-29'
"""


def volatility_forecast(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Forecast each asset's mean absolute daily return, holding out the last two weeks to compare."""
    forecast_start = (clock - volatility.NEXT_DAYS * DAY).date()
    return volatility.forecast_volatility(
        daily.compute_log_returns(open_tables(spark, folder).quotes()), forecast_start
    )


ACTUAL_MOVES_SQL = f"""
SELECT coin_id, avg(abs(log_return)) FILTER (day BETWEEN 0 AND 13) AS actual_move
FROM (SELECT *, quote_date - DATE '2024-01-17' AS day FROM ({sql.RETURNS})) GROUP BY coin_id
HAVING count(*) FILTER (day BETWEEN -30 AND -1) >= 20
   AND count(*) FILTER (day BETWEEN 0 AND 13) >= 10
"""


def asset_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster assets by price behaviour into pegged, low-volatility and high-volatility groups."""
    return behaviour.cluster_assets(
        daily.compute_log_returns(open_tables(spark, folder).quotes())
    )


ASSET_TRAITS_SQL = f"""
SELECT coin_id, median(abs(log_return)) AS typical_move, avg((log_return > 0)::INT) AS up_share,
       avg((abs(log_return) > 0.1)::INT) AS jump_share
FROM ({sql.RETURNS}) GROUP BY coin_id HAVING count(*) >= 30
"""


def quote_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct live quote for anomalies in price, market cap, volume and timing."""
    return anomalies.score_quotes(open_tables(spark, folder).bronze())


def market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model of the market's volatility regimes and label each day with its regime."""
    return regimes.label_daily_regimes(
        daily.compute_log_returns(open_tables(spark, folder).quotes())
    )
