"""Forecast each asset's daily volatility using linear regression on its past volatility."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, try_divide

from pricelake.analytics.daily import clipped_return
from pricelake.sources.scratch import materialize

PAST_DAYS, MIN_PAST_RETURNS = 30, 20
NEXT_DAYS, MIN_NEXT_RETURNS = 14, 10

# Volatility spans orders of magnitude, so the model works in log space. This floor keeps the log
# finite for pegged assets.
_VOLATILITY_FLOOR = 1e-6


def forecast_volatility(
    returns: DataFrame, forecast_start: date, max_return: float = 0.25
) -> DataFrame:
    """Return predicted and actual mean absolute returns for the two weeks from ``forecast_start``.

    The model is trained on earlier two-week periods, whose labels all predate ``forecast_start``.
    With fewer than two distinct labels, the forecast falls back to the past month's mean. Returns
    are clipped to ``max_return`` in the features but not in the actuals. Model predictions are
    capped at the largest move in the training labels.
    """
    examples = materialize(_build_examples(returns, forecast_start, max_return))
    features_sql = ", ".join(
        f"ln({name} + {_VOLATILITY_FLOOR})" for name in ("week", "month", "ever")
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector(expr(f"array({features_sql})")),
            "label": expr(f"ln(actual_move + {_VOLATILITY_FLOOR})"),
        }
    )
    train_df = examples.filter("fortnights_back > 0 AND label < double('infinity')")
    test_df = examples.filter("fortnights_back = 0")

    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return test_df.selectExpr("coin_id", "actual_move", "month AS predicted_move")
    model = LinearRegression(regParam=1e-3, solver="normal").fit(train_df)
    prediction_expr = f"greatest(0D, exp(least(prediction, {max_label}D)) - {_VOLATILITY_FLOOR}) AS predicted_move"
    return model.transform(test_df).selectExpr(
        "coin_id", "actual_move", prediction_expr
    )


def _build_examples(
    returns: DataFrame, forecast_start: date, max_return: float
) -> DataFrame:
    """Build one row per asset and forecast date, with trailing and forward volatility."""
    min_offset = f"greatest(0, ceil((-{PAST_DAYS} - day) / {NEXT_DAYS}))"
    max_offset = f"floor(({NEXT_DAYS - 1} - day) / {NEXT_DAYS})"
    expanding_window = (
        Window.partitionBy("coin_id")
        .orderBy(desc("fortnights_back"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expanding_mean = try_divide(
        *(F.sum(name).over(expanding_window) for name in ("next_sum", "next_returns"))
    )
    return (
        returns.withColumns(
            {
                "move": expr(f"abs({clipped_return(max_return)})"),
                "day": expr(f"datediff(quote_date, DATE'{forecast_start}')"),
            }
        )
        .filter(f"day < {NEXT_DAYS}")
        .withColumn(
            "fortnights_back", expr(f"explode(sequence({min_offset}, {max_offset}))")
        )
        .withColumn("day", expr(f"day + fortnights_back * {NEXT_DAYS}"))
        .groupBy("coin_id", "fortnights_back")
        .agg(
            expr("count_if(day < 0) AS past_returns"),
            expr("avg(move) FILTER (WHERE day < 0) AS month"),
            expr("avg(move) FILTER (WHERE day BETWEEN -7 AND -1) AS week"),
            expr("count_if(day >= 0) AS next_returns"),
            expr("sum(move) FILTER (WHERE day >= 0) AS next_sum"),
            expr("avg(abs(log_return)) FILTER (WHERE day >= 0) AS actual_move"),
        )
        .withColumns({"week": coalesce("week", "month"), "ever": expanding_mean})
        .filter(
            f"past_returns >= {MIN_PAST_RETURNS} AND next_returns >= {MIN_NEXT_RETURNS}"
        )
    )
