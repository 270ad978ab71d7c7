"""Detect anomalous live quotes using the Mahalanobis distance.

Each quote is described by a few signals. Their centre, scale and correlation are estimated from
all quotes, using quantiles where outliers would distort a mean. The anomaly score is the distance
from that centre.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from pricelake.functions.quantiles import ACCURACY
from pricelake.functions.times import HOUR, elapsed
from pricelake.layers import silver
from pricelake.layers.bronze import (
    HAS_PRICE,
    HAS_TIME,
    LIVE,
    Bronze,
    deduplicate_live_quotes,
    normalize_live_quotes,
    filter_valid_quotes,
)
from pricelake.operators.series import Series
from pricelake.sources.scratch import materialize

# Signals computed for each quote. A null signal is treated as normal, since missing values have
# their own indicator signals.
SIGNALS = {
    "price_jump": "ln(price / usual_price)",
    "supply_jump": "ln(try_divide(market_cap, price) / usual_supply)",
    "turnover": "ln(try_divide(total_volume, market_cap))",
    "delay": f"IF({HAS_TIME}, asinh(delay_hours), NULL)",
    "frozen": f"IF({HAS_TIME}, asinh(repeated_hours), NULL)",
    "no_price": f"double(({HAS_PRICE}) IS NOT TRUE)",
    "no_time": f"double(({HAS_TIME}) IS NOT TRUE)",
    "no_cap_or_volume": "double((market_cap > 0 AND total_volume > 0) IS NOT TRUE)",
}

_QUOTE_COLUMNS = (
    *silver.KEY,
    "price",
    "market_cap",
    "total_volume",
    "first_fetched_at",
    "copies",
)
_BASELINE_QUOTES = 5
_NORMAL_DECILE_RANGE = 2.563
_RIDGE = 0.05

# Cap that keeps the means finite. Signals are log-scaled, so only infinite values exceed it.
_TAIL_COMPRESSION_SCALE = 1000


def score_quotes(bronze: Bronze, review_threshold: float = 4.0) -> DataFrame:
    """Return each distinct live quote with its ``anomaly_score`` and strongest signal.

    ``needs_review`` flags all scores above ``review_threshold``, with no limit on their number. It
    also flags quotes missing a price or timestamp, even when those are common enough to score low.
    A single signal reaches the default threshold at a robust z-score of about 27.
    """
    standardized_df = _standardize_signals(materialize(_compute_signals(bronze)))
    whitened_exprs = (
        " + ".join(
            f"{weight}D * {name}" for name, weight in zip(SIGNALS, weights) if weight
        )
        for weights in _compute_whitening_matrix(standardized_df)
    )
    squared_distance = " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
    magnitudes = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in SIGNALS
    )
    scored_df = standardized_df.selectExpr(
        *_QUOTE_COLUMNS,
        f"sqrt({squared_distance}) AS anomaly_score",
        f"greatest({magnitudes}).name AS main_signal",
    )
    is_invalid = F.expr(f"({HAS_PRICE} AND {HAS_TIME}) IS NOT TRUE")
    return scored_df.withColumn(
        "needs_review", (col("anomaly_score") > review_threshold) | is_invalid
    )


def _compute_signals(bronze: Bronze) -> DataFrame:
    """Compute the signals for each distinct live quote.

    Baselines are rolling medians of the preceding quotes, so one bad quote does not skew the next.
    """

    def with_baselines(df: DataFrame, window: WindowSpec) -> DataFrame:
        baseline_window = window.rowsBetween(-_BASELINE_QUOTES, -1)
        supply = F.expr("IF(market_cap > 0, market_cap / price, NULL)")
        return df.withColumns(
            {
                "prices": collect_list("price").over(baseline_window),
                "supplies": collect_list(supply).over(baseline_window),
            }
        )

    baselines = (
        Series.of(filter_valid_quotes(bronze.quotes()), silver.PREFERENCE)
        .trailing(_BASELINE_QUOTES, with_baselines)
        .rows()
        .filter(f"data_source = '{LIVE}'")
        .selectExpr(
            *silver.KEY,
            "get(sort_array(prices), size(prices) div 2) AS usual_price",
            "get(sort_array(supplies), size(supplies) div 2) AS usual_supply",
        )
    )
    capped_signals = {
        name: F.expr(
            f"IF(abs({name}) > {_TAIL_COMPRESSION_SCALE}, {_TAIL_COMPRESSION_SCALE}, {name})"
        )
        for name in SIGNALS
    }
    ingestion_cols = ("copies", "first_fetched_at", "last_fetched_at")
    return (
        normalize_live_quotes(
            deduplicate_live_quotes(bronze.live), "total_volume", *ingestion_cols
        )
        .withColumn("delay_hours", elapsed("observed_at", "first_fetched_at", HOUR))
        .withColumn(
            "repeated_hours", elapsed("first_fetched_at", "last_fetched_at", HOUR)
        )
        .join(baselines, list(silver.KEY), "left")
        .selectExpr(
            *_QUOTE_COLUMNS,
            *(f"{signal} AS {name}" for name, signal in SIGNALS.items()),
        )
        .withColumns(capped_signals)
    )


def _standardize_signals(signals: DataFrame) -> DataFrame:
    """Convert each signal to a median-centred robust z-score and compress its tails with asinh."""
    signal_stats = signals.selectExpr(
        *(
            f"struct(percentile_approx({name}, array(0.1, 0.5, 0.9), {ACCURACY}), stddev({name}))"
            for name in SIGNALS
        )
    ).first()
    scaled_signals = {}
    for name, (deciles, stddev) in zip(SIGNALS, signal_stats):
        p10, median, p90 = deciles or (0.0, 0.0, 0.0)
        scale = max((p90 - p10) / _NORMAL_DECILE_RANGE, (stddev or 0.0) / 2) or 1.0
        scaled_signals[name] = F.expr(
            f"coalesce(asinh(({name} - ({median}D)) / {scale}D), 0D)"
        )
    return signals.withColumns(scaled_signals)


def _compute_whitening_matrix(standardized_df: DataFrame) -> np.ndarray:
    """Compute the matrix that decorrelates the signals, so that one fault is not counted twice."""
    names = list(SIGNALS)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    products = standardized_df.selectExpr(
        *(f"avg({names[i]} * {names[j]})" for i, j in pairs)
    ).first()
    moments = np.zeros((len(names), len(names)))
    for (i, j), product in zip(pairs, products):
        moments[i, j] = moments[j, i] = product or 0.0
    moments += _RIDGE * np.eye(len(names))
    scales = np.sqrt(moments.diagonal())
    return np.tril(
        np.linalg.inv(np.linalg.cholesky(moments / np.outer(scales, scales)))
    )
