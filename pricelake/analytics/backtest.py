"""Backtest a moving-average crossover strategy against buy-and-hold."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, struct

from pricelake.layers.gold import FLOAT_TOLERANCE, DEFAULT_RULES, GoldRules, with_trend
from pricelake.operators.series import RunningAggregate, Series


def backtest_crossover_strategy(
    prices: Series, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Compute trade counts and log returns per asset for the crossover strategy.

    The strategy buys when the price crosses above its moving average and sells when it crosses
    below. It starts in cash and pays no fees. Orders fill at the next quote to avoid look-ahead
    bias. Any open position is closed at the last quote.
    """
    above, below = (
        expr(f"IF(pct_change_24h {op} 0, observed_at, NULL)") for op in "><"
    )
    signal_inputs = with_trend(prices, rules).running(
        above_at=RunningAggregate(F.max, above, exclusive=True),
        below_at=RunningAggregate(F.max, below, exclusive=True),
        previous_at=RunningAggregate(F.max, col("observed_at"), exclusive=True),
        following=RunningAggregate(
            F.min, struct("observed_at", "price"), backward=True, exclusive=True
        ),
    )

    def generate_orders(df: DataFrame) -> DataFrame:
        was_below = "coalesce(below_at > above_at, below_at IS NOT NULL)"
        return (
            df.withColumn("buys", expr(f"pct_change_24h > 0 AND {was_below}"))
            .withColumn("sells", expr("pct_change_24h < 0 AND above_at > below_at"))
            .filter("buys OR sells OR previous_at IS NULL OR following IS NULL")
            .withColumn("fill", coalesce("following.price", "price"))
            .drop("moving_avg_24h", "above_at", "below_at", "previous_at", "following")
        )

    def with_entry_price(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("cost", lag(expr("IF(buys, fill, NULL)")).over(window))

    def aggregate_trades(df: DataFrame) -> DataFrame:
        return df.groupBy("coin_id").agg(
            expr("count(cost) AS trades"),
            expr("count_if(fill > cost) AS winning_trades"),
            expr("coalesce(sum(ln(fill / cost)), 0D) AS strategy"),
            expr("ln(max_by(price, observed_at) / min_by(price, observed_at)) AS hold"),
        )

    totals = (
        signal_inputs.map(generate_orders)
        .trailing(1, with_entry_price)
        .summarize(aggregate_trades)
    )
    return_exprs = (
        f"IF(abs({name}) < {FLOAT_TOLERANCE}D, 0D, {name}) AS {name}_log_return"
        for name in ("strategy", "hold", "excess")
    )
    return totals.withColumn("excess", expr("strategy - hold")).selectExpr(
        "coin_id", "trades", "winning_trades", *return_exprs
    )
