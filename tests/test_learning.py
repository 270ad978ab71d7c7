"""Model tests: accuracy on held-out or synthetic ground truth, and no look-ahead leakage."""

import numpy as np
import pytest

from pricelake.functions.times import DAY, EPOCH, HOUR
from pricelake.learning import behaviour, regimes
from pricelake.queries import analytics, learning
from pricelake.queries.inputs import CLOCK
from tests.compare import assert_matches_sql
from tests.made_up import live_row, write_tables


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def write_daily_tables(data_dir, log_returns, live=()):
    """Write one asset per row of ``log_returns``, with its last close on the day before CLOCK."""
    history = [
        (
            f"asset-{asset}",
            CLOCK - (len(log_prices) - day) * DAY,
            float(np.exp(log_price)),
            1.0,
        )
        for asset, log_prices in enumerate(log_returns.cumsum(axis=1))
        for day, log_price in enumerate(log_prices)
    ]
    return write_tables(data_dir, bronze_history=history, bronze_live=live)


def test_deterministic_columns_match_sql_on_edge_cases(spark, odd_tables, as_if_large):
    directions_df = learning.next_move_direction(spark, odd_tables).where(
        "p_up BETWEEN 0 AND 1"
    )
    assert_matches_sql(directions_df.drop("p_up"), learning.NEXT_MOVES_SQL, odd_tables)
    forecast_df = learning.volatility_forecast(spark, odd_tables).where(
        "predicted_move BETWEEN 0 AND 9"
    )
    assert_matches_sql(
        forecast_df.drop("predicted_move"), learning.ACTUAL_MOVES_SQL, odd_tables
    )
    clusters_df = learning.asset_behaviour_clusters(spark, odd_tables)
    clusters_df = clusters_df.where("cluster_id BETWEEN 0 AND 4")
    assert_matches_sql(
        clusters_df.drop("cluster_id"), learning.ASSET_TRAITS_SQL, odd_tables
    )


def test_direction_auc_beats_chance_on_holdout(spark, larger_tables):
    result_df = learning.next_move_direction(spark, larger_tables)
    assert_matches_sql(result_df.drop("p_up"), learning.NEXT_MOVES_SQL, larger_tables)
    pdf = to_sorted_pandas(result_df, "p_up")
    n_up = pdf.went_up.sum()
    n_down = (~pdf.went_up).sum()
    assert (pdf.p_up.rank()[pdf.went_up].sum() - n_up * (n_up + 1) / 2) / (
        n_up * n_down
    ) >= 0.55


def test_direction_model_has_no_lookahead_leakage(spark, tmp_path):
    prices = np.random.default_rng(0).uniform(9, 11, (3, 150))

    def predict(name):
        live = [
            live_row(f"asset-{asset}", CLOCK - age * HOUR, float(price))
            for (asset, age), price in np.ndenumerate(prices)
        ]
        predictions = learning.next_move_direction(
            spark, write_tables(tmp_path / name, bronze_live=live)
        )
        predictions = to_sorted_pandas(predictions, "coin_id", "observed_at")
        return predictions.p_up[predictions.observed_at <= CLOCK - 20 * HOUR]

    before = predict("before")
    prices[:, :20] *= 3
    np.testing.assert_allclose(predict("after"), before, rtol=1e-6)


def test_volatility_forecast_matches_holdout_rank_and_scale(spark, larger_tables):
    result_df = learning.volatility_forecast(spark, larger_tables)
    assert_matches_sql(
        result_df.drop("predicted_move"), learning.ACTUAL_MOVES_SQL, larger_tables
    )
    pdf = to_sorted_pandas(result_df, "coin_id")
    assert pdf.predicted_move.rank().corr(pdf.actual_move.rank()) >= 0.7
    assert 0.5 <= pdf.predicted_move.median() / pdf.actual_move.median() <= 2


def test_volatility_forecast_has_no_lookahead_leakage(spark, tmp_path):
    log_returns = (
        np.random.default_rng(0).normal(size=(20, 120))
        * np.linspace(0, 0.1, 20)[:, None]
    )
    before = learning.volatility_forecast(
        spark, write_daily_tables(tmp_path / "before", log_returns)
    )
    log_returns[:, -14:] *= 5
    after = learning.volatility_forecast(
        spark, write_daily_tables(tmp_path / "after", log_returns)
    )
    before = to_sorted_pandas(before, "coin_id")
    after = to_sorted_pandas(after, "coin_id")
    np.testing.assert_allclose(
        after.predicted_move, before.predicted_move, rtol=1e-6, atol=1e-12
    )
    np.testing.assert_allclose(after.actual_move, 5 * before.actual_move)


def test_clusters_are_compact_and_numbered_by_ascending_volatility(
    spark, larger_tables
):
    result_df = learning.asset_behaviour_clusters(spark, larger_tables)
    assert_matches_sql(
        result_df.drop("cluster_id"), learning.ASSET_TRAITS_SQL, larger_tables
    )
    pdf = to_sorted_pandas(result_df, "coin_id")
    features = pdf[list(behaviour.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_id).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.typical_move.is_monotonic_increasing
    )
    assert (
        sq_distances[pdf.index, pdf.cluster_id].sum()
        <= (scaled**2).sum(axis=0).sum() / 2
    )
    assert (sq_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95


def test_injected_anomalies_get_the_highest_scores(spark, tmp_path):
    rng = np.random.default_rng(0)

    def make_quote(asset, age, price=1.0, cap=1.0, volume=1.0, delay=0 * HOUR):
        base_price = 10.0**asset * rng.lognormal(0, 0.01)
        fetched_at = CLOCK - age * HOUR
        ts = fetched_at - delay - rng.integers(120) * HOUR / 3600
        volume_usd = volume * base_price * 5e4 * rng.lognormal(0, 0.3)
        return live_row(
            f"asset-{asset}",
            ts,
            price * base_price,
            cap * base_price * 1e6,
            volume_usd,
            fetched_at,
        )

    anomalies = {
        (0, 50): ("price_jump", {"price": 10.0, "cap": 10.0, "volume": 10.0}),
        (1, 60): ("supply_jump", {"cap": 3.0, "volume": 3.0}),
        (2, 70): ("turnover", {"volume": 1e5}),
        (3, 80): ("delay", {"delay": 900 * HOUR}),
        (4, 90): ("no_price", {"price": 0.0}),
    }
    live = [
        make_quote(asset, age, **anomalies.get((asset, age), (None, {}))[1])
        for asset in range(8)
        for age in range(200)
    ]
    live.append(live_row("asset-5", EPOCH, 1e5, 1e11, 5e9))
    scored_df = learning.quote_anomaly_scores(
        spark, write_tables(tmp_path, bronze_live=live * 2)
    )
    pdf = to_sorted_pandas(scored_df, "anomaly_score")
    top_scored = pdf.tail(6).sort_values("coin_id")
    assert len(pdf) == len(live) and np.isfinite(pdf.anomaly_score).all()
    assert list(top_scored.main_signal) == [
        *(signal for signal, _ in anomalies.values()),
        "no_time",
    ]
    assert top_scored.needs_review.all() and pdf.needs_review.mean() < 0.01


def test_review_flags_all_invalid_quotes_and_few_valid_ones(spark, sample_tables):
    pdf = to_sorted_pandas(
        learning.quote_anomaly_scores(spark, sample_tables), "anomaly_score"
    )
    is_invalid = (pdf.price == 0) | (pdf.observed_at == EPOCH)
    assert is_invalid.any() and pdf.needs_review[is_invalid].all()
    assert pdf.needs_review[~is_invalid].mean() < 0.02


def test_every_edge_case_live_row_is_scored(spark, odd_tables):
    scored_df = learning.quote_anomaly_scores(spark, odd_tables).where(
        "anomaly_score < 1000"
    )
    row_count_sql = "SELECT count(*) AS copies FROM bronze_live"
    assert_matches_sql(
        scored_df.selectExpr("sum(copies) AS copies"), row_count_sql, odd_tables
    )


def test_models_handle_infinite_prices(spark, tmp_path):
    log_returns = np.random.default_rng(0).normal(0, 0.03, (12, 120))
    log_returns[0, 70] = np.inf
    data_dir = write_daily_tables(
        tmp_path, log_returns, live=[live_row("asset-1", CLOCK, np.inf)]
    )
    assert (
        learning.volatility_forecast(spark, data_dir)
        .where("predicted_move < 1")
        .count()
        == 12
    )
    assert (
        learning.quote_anomaly_scores(spark, data_dir)
        .where("anomaly_score < 1000")
        .count()
        == 1
    )
    assert analytics.comovement_groups(spark, data_dir).count() == 11


def test_injected_turbulence_is_detected_as_contiguous_phases(spark, tmp_path):
    is_turbulent = np.repeat([False, True, False, True], [50, 25, 60, 15])
    log_returns = np.random.default_rng(0).normal(size=(30, 150)) * np.where(
        is_turbulent, 0.05, 0.02
    )
    pdf = to_sorted_pandas(
        learning.market_regimes(spark, write_daily_tables(tmp_path, log_returns)),
        "quote_date",
    )
    assert ((pdf.regime == "turbulent") == is_turbulent[1:]).mean() >= 0.97
    assert pdf.phase_no.max() == 4


def test_reported_market_metrics_are_not_clipped(spark, tmp_path):
    row = learning.market_regimes(
        spark, write_daily_tables(tmp_path, np.array([[0, 1], [0, 3]]))
    ).first()
    assert (row.market_return, row.dispersion) == pytest.approx((2, 1))


def test_high_market_volatility_is_turbulent_with_constant_dispersion():
    is_turbulent = np.repeat([False, True, False], [150, 40, 150])
    returns = np.random.default_rng(0).normal(size=340) * np.where(
        is_turbulent, 0.04, 0.01
    )
    predicted = (
        regimes.estimate_turbulence_probability(
            np.column_stack([returns, np.full(340, 0.05)])
        )
        > 0.5
    )
    assert (predicted == is_turbulent).mean() >= 0.97


@pytest.mark.parametrize("days", [0, 1, 9, 365])
@pytest.mark.parametrize("noise", [0.0, 0.01])
def test_stationary_market_has_zero_turbulence_probability(days, noise):
    returns = np.random.default_rng(0).normal(0, noise, days)
    assert not regimes.estimate_turbulence_probability(
        np.column_stack([returns, np.full(days, noise)])
    ).any()
