"""Predict whether an asset's next price is higher, using logistic regression on recent returns."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from pricelake.functions.times import HOUR, elapsed, timestamp_literal
from pricelake.operators.series import Series
from pricelake.sources.scratch import materialize

_LOOKBACK_ROWS = 12
_HORIZONS = (1, 2, 3, 6, _LOOKBACK_ROWS)


def predict_direction(prices: Series, split: datetime) -> DataFrame:
    """Return ``p_up`` and the actual outcome for quotes from ``split`` on that have a next quote.

    The model is trained only on outcomes known before ``split``.
    """
    lagged_df = (
        prices.trailing(_LOOKBACK_ROWS + 1, _build_examples)
        .rows()
        .filter("quote IS NOT NULL")
    )
    examples = materialize(
        lagged_df.selectExpr(
            "coin_id",
            "quote.observed_at",
            "observed_at AS known_at",
            "price > quote.price AS went_up",
            "quote.signals",
        )
    ).withColumns(
        {"features": array_to_vector(col("signals")), "label": F.expr("int(went_up)")}
    )
    train_df = examples.filter(col("known_at") < timestamp_literal(split))
    test_df = examples.filter(col("observed_at") >= timestamp_literal(split))

    up_count, total_count = train_df.selectExpr("count_if(went_up)", "count(*)").first()
    if 0 < up_count < total_count:
        test_df = (
            LogisticRegression(regParam=1e-3, maxIter=12)
            .fit(train_df)
            .transform(test_df)
        )
        p_up = vector_to_array(col("probability"))[1]
    else:
        p_up = lit((up_count + 1) / (total_count + 2))
    return test_df.select("coin_id", "observed_at", "went_up", p_up.alias("p_up"))


def _build_examples(rows: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add a ``quote`` struct holding the previous quote and its point-in-time features.

    Returns are scaled by the asset's recent mean absolute return and bounded with tanh, so that
    one model fits all volatility levels and a provider error cannot dominate it. Each return also
    has an interaction term with quote density: densely quoted assets tend to show momentum, while
    hourly ones tend to mean-revert.
    """
    lookback_window = in_order.rowsBetween(1 - _LOOKBACK_ROWS, 0)
    log_returns = {
        f"move_{lag}": log(col("price") / F.lag("price", lag).over(in_order))
        for lag in _HORIZONS
    }
    gap_hours = elapsed(F.lag("observed_at").over(in_order), "observed_at", HOUR)
    rolling_stats = {
        "usual_move": F.expr("avg(abs(move_1))").over(lookback_window),
        "unchanged": F.expr("avg(int(move_1 = 0))").over(lookback_window),
        "density": F.expr("avg(exp(-4 * pause))").over(lookback_window),
    }
    scaled_returns = [
        f"tanh(try_divide(move_{lag}, usual_move * sqrt({lag})))" for lag in _HORIZONS
    ]
    feature_exprs = [
        *scaled_returns,
        *(f"density * {expr}" for expr in scaled_returns),
        "unchanged",
        "density",
    ]
    features_sql = ", ".join(
        f"float(nanvl(coalesce({expr}, 0), 0))" for expr in feature_exprs
    )
    quote = F.expr(f"struct(observed_at, price, array({features_sql}) AS signals)")
    return (
        rows.withColumns(log_returns | {"pause": gap_hours})
        .withColumns(rolling_stats)
        .withColumn("quote", F.lag(quote).over(in_order))
    )
