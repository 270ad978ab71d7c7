"""Test sketch-based approximate reports against exact DuckDB results."""

import numpy as np
import pytest

from pricelake.queries import monitoring
from tests.compare import connect_duckdb
from tests.made_up import collect_sorted


@pytest.fixture(params=["odd_tables", "larger_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile):
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(values), estimate, rtol=1e-9, atol=1e-10)
    )
    assert np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1


def test_deviation_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(monitoring.DEVIATIONS_BY_DAY_SQL)
    actual = collect_sorted(monitoring.deviation_quantiles(spark, folder))
    for (day, values), (actual_day, count, *estimates) in zip(
        exact.fetchall(), actual, strict=True
    ):
        assert (actual_day, count) == (day, len(values)) and estimates == sorted(
            estimates
        )
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            assert_near_rank(estimate, values, quantile)


def test_lag_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(monitoring.LAGS_BY_HOUR_SQL)
    actual = collect_sorted(monitoring.ingestion_lag_quantiles(spark, folder))
    for (hour, lags), row in zip(exact.fetchall(), actual, strict=True):
        assert row[:3] == (hour, len(lags), max(lags))
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, lags, quantile)


def test_active_asset_counts(spark, folder):
    exact = connect_duckdb(folder).sql(monitoring.EXACT_ACTIVE_ASSETS_SQL)
    actual = collect_sorted(monitoring.active_asset_counts(spark, folder))
    for (day, *counts), (actual_day, *estimates) in zip(
        exact.fetchall(), actual, strict=True
    ):
        assert actual_day == day and estimates == pytest.approx(counts, rel=0.05, abs=2)
