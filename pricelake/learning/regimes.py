"""Detect calm and turbulent market regimes.

Spark aggregates all returns into two daily features: the market return and the cross-sectional
dispersion. A hidden Markov model with a low-variance and a high-variance state is fitted to that
series, which has only one row per day. Unlike a threshold, the model accounts for regime
persistence, so a single outlier day does not trigger a regime change.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelake.analytics.daily import clipped_return

# A day's market return is one observation, while its dispersion is based on many correlated ones.
_EMISSION_WEIGHTS = np.array([1.0, 4.0])

# Transition pseudocounts that favour regimes lasting several weeks.
_PRIOR_TRANSITION_COUNTS = np.array([[50.0, 1.0], [1.0, 50.0]])

# States whose variances differ by less than this factor are treated as a single regime.
_MIN_CONTRAST = 1.5

_EPSILON = 1e-18
_MAX_ITERATIONS = 200


def label_daily_regimes(
    returns: DataFrame, max_return: float = 0.25, clip_fraction: float = 0.01
) -> DataFrame:
    """Return daily market statistics with ``p_turbulent``, ``regime`` and ``phase_no``.

    The reported statistics use raw returns. For robustness, the model uses returns clipped to
    ``max_return``. See :func:`estimate_turbulence_probability` for ``clip_fraction``.
    """
    clipped_expr = clipped_return(max_return)
    daily_stats = (
        returns.groupBy("quote_date")
        .agg(
            expr("count(*) AS assets"),
            expr("avg(log_return) AS market_return"),
            expr("stddev_pop(log_return) AS dispersion"),
            expr(f"avg({clipped_expr}) AS move"),
            expr(f"stddev_pop({clipped_expr}) AS scatter"),
        )
        .toArrow()
        .sort_by("quote_date")
    )
    p_turbulent = estimate_turbulence_probability(
        np.column_stack([daily_stats["move"], daily_stats["scatter"]]), clip_fraction
    )
    daily_stats = daily_stats.drop_columns(["move", "scatter"])
    is_turbulent = p_turbulent > 0.5
    labels = {
        "p_turbulent": pa.array(p_turbulent),
        "regime": pa.array(np.where(is_turbulent, "turbulent", "calm"), pa.string()),
        "phase_no": pa.array(
            np.cumsum(np.diff(is_turbulent, prepend=is_turbulent[:1])) + 1
        ),
    }
    for name, values in labels.items():
        daily_stats = daily_stats.append_column(name, values)
    return returns.sparkSession.createDataFrame(daily_stats)


def estimate_turbulence_probability(
    features: np.ndarray, clip_fraction: float = 0.01
) -> np.ndarray:
    """Estimate each day's probability of the high-variance state using Baum-Welch.

    Both daily features are squared, and the top ``clip_fraction`` of each is winsorized.
    """
    all_calm = np.zeros(len(features))
    if len(features) < 2:
        return all_calm
    squares = (
        np.minimum(features**2, np.quantile(features**2, 1 - clip_fraction, axis=0))
        + _EPSILON
    )
    variances = np.outer([0.5, 2.0], squares.mean(axis=0))
    posteriors = np.zeros((len(features), 2))
    transition_counts = np.zeros((2, 2))

    for _ in range(_MAX_ITERATIONS):
        neg_log_likelihood = (
            (squares[:, None] / variances + np.log(variances)) @ _EMISSION_WEIGHTS / 2
        )
        transition_matrix = (transition_counts + _PRIOR_TRANSITION_COUNTS) / (
            transition_counts + _PRIOR_TRANSITION_COUNTS
        ).sum(axis=1, keepdims=True)
        prev_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            np.exp(neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood),
            transition_matrix,
        )
        # Add one average day to each state as a pseudo-observation to prevent variance collapse.
        variances = (posteriors.T @ squares + squares.mean(axis=0)) / (
            posteriors.sum(axis=0)[:, None] + 1
        )
        if np.allclose(posteriors, prev_posteriors, atol=1e-4):
            break

    calm, turbulent = np.argsort(np.log(variances) @ _EMISSION_WEIGHTS)
    states_differ = (variances[turbulent] / variances[calm]).max() >= _MIN_CONTRAST
    return posteriors[:, turbulent] if states_differ else all_calm


def _forward_backward(
    likelihoods: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior state probabilities per step and the expected transition counts."""
    forward = np.empty_like(likelihoods)
    backward = np.ones_like(likelihoods)
    prior = np.full(2, 0.5)
    for step, likelihood in enumerate(likelihoods):
        forward[step] = prior * likelihood / (prior @ likelihood)
        prior = forward[step] @ transition_matrix
    for step in range(len(likelihoods) - 2, -1, -1):
        unnormalized = transition_matrix @ (likelihoods[step + 1] * backward[step + 1])
        backward[step] = unnormalized / unnormalized.sum()

    posteriors = forward * backward
    transition_posteriors = (
        forward[:-1, :, None]
        * transition_matrix
        * (likelihoods * backward)[1:, None, :]
    )
    transition_posteriors /= transition_posteriors.sum(axis=(1, 2), keepdims=True)
    return posteriors / posteriors.sum(
        axis=1, keepdims=True
    ), transition_posteriors.sum(axis=0)
