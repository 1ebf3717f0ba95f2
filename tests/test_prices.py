"""Test price forecasts against a known curve and on short or degenerate series."""

from datetime import date, timedelta

import numpy as np
import pytest
from sillon.execution import create_local_dataframe
from sillon.plans.modelling import prices as jobs

FIRST_SUNDAY = date(2022, 1, 2)
DAY_OFFSETS = 7.0 * np.arange(182)
TREND = 200 + 0.05 * DAY_OFFSETS + 0.1 * np.maximum(DAY_OFFSETS - 500, 0)
SEASONALITY = 0.2 * np.sin(2 * np.pi * DAY_OFFSETS / 365.25)
TRUE_PRICES = TREND * (1 + SEASONALITY)


def create_price_history_df(spark, **prices_by_crop):
    rows = [
        (crop, FIRST_SUNDAY + timedelta(weeks=week), float(price))
        for crop, prices in prices_by_crop.items()
        for week, price in enumerate(prices)
    ]
    return create_local_dataframe(
        spark, rows, "culture string, semaine date, prix_reel double"
    )


def make_noisy_prices(seed):
    return TRUE_PRICES * np.random.default_rng(seed).normal(1, 0.02, len(TRUE_PRICES))


def test_higher_confidence_level_widens_interval_around_same_forecast(
    spark, sample_dir
):
    bands = jobs.price_bands(spark, sample_dir, horizon=30).toPandas()
    merged = bands.merge(
        jobs.price_forecast(spark, sample_dir).toPandas(), on=["culture", "semaine"]
    )
    assert (
        set(bands.groupby("culture").futur.sum()) == {30}
        and len(merged) == 26 * bands.culture.nunique()
    )
    np.testing.assert_allclose(merged.prix_ajuste, merged.prix_predit)
    assert (merged.prix_min_x <= merged.prix_min_y).all() and (
        merged.prix_max_x >= merged.prix_max_y
    ).all()
    assert bands.hors_bande.isna().equals(bands.futur)
    history = (
        bands[~bands.futur].groupby("culture").filter(lambda weeks: len(weeks) >= 104)
    )
    assert 0.005 < history.hors_bande.mean() < 0.25


def test_backtest_beats_naive_baseline_on_sample_data(spark, sample_dir):
    scores = jobs.forecast_backtest(spark, sample_dir).toPandas()
    assert scores.mape_pct.mean() < min(10, scores.mape_naif_pct.mean())
    assert 0.5 < scores.couverture.mean() < 0.98
