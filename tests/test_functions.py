"""Test formulas against worked examples and decimal arithmetic against exact fractions."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sillon.execution import create_local_dataframe
from sillon.functions import agronomy, dates, numeric
from sillon.rules import Rules
from sillon.schemas import SOIL_TEST_COLUMNS
from tests.helpers import evaluate_expression

SOIL_SCHEMA = ", ".join(f"{name} double" for name in SOIL_TEST_COLUMNS)


def round_half_up(value: Fraction, places: int) -> float:
    return math.copysign(
        math.floor(abs(value) * 10**places + Fraction(1, 2)) / 10**places, value
    )


def test_halves_round_away_from_zero_despite_floating_point_error(spark):
    values = (1.005, -1.005, 2.675, 0.035 * 3, 1.0049999999, -0.001, None)
    rounded = evaluate_expression(
        spark, numeric.round_half_up("x", 2), "x double", *values
    )
    assert rounded == [1.01, -1.01, 2.68, 0.11, 1.0, 0.0, None]
    assert math.copysign(1, rounded[5]) == 1


def test_large_values_are_not_incorrectly_rounded_up(spark):
    values = (2e13, 1000000000000.48, 1000000000000.5, -1000000000000.5, 1e300)
    rounded = evaluate_expression(
        spark, numeric.round_half_up("x", 0), "x double", *values
    )
    assert rounded == [2e13, 1e12, 1e12 + 1, -1e12 - 1, 1e300]
    assert evaluate_expression(
        spark, numeric.round_half_up("x", 4), "x double", 5e9
    ) == [5e9]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**5), 10**5), st.integers(0, 10**4)),
        min_size=50,
        max_size=200,
    )
)
def test_products_round_as_exact_decimals(spark, pairs):
    rows = [(a / 100, b * 5 / 100) for a, b in pairs]
    rounded = evaluate_expression(
        spark,
        numeric.round_half_up(F.col("a") * F.col("b"), 3),
        "a double, b double",
        *rows,
    )
    assert rounded == [round_half_up(Fraction(a * b * 5, 10**4), 3) for a, b in pairs]


def test_sums_and_means_round_as_exact_decimals_in_any_order(spark):
    rng = random.Random(1)
    groups = {
        group: [rng.randint(-900, 900) for _ in range(rng.choice([2, 4, 100]))]
        for group in range(400)
    }
    rows = [
        (group, cents / 100) for group, values in groups.items() for cents in values
    ]
    total = numeric.round_half_up(numeric.exact_sum("x"), 1)
    mean = numeric.round_half_up(numeric.exact_mean("x"), 2)
    results = (
        create_local_dataframe(spark, rows, "g int, x double")
        .repartition(7)
        .groupBy("g")
        .agg(total, mean)
        .collect()
    )
    for group, *aggregates in results:
        exact_total = Fraction(sum(groups[group]), 100)
        assert aggregates == [
            round_half_up(exact_total, 1),
            round_half_up(exact_total / len(groups[group]), 2),
        ]


def test_exact_sum_does_not_overflow_on_large_values(spark):
    assert evaluate_expression(
        spark, numeric.exact_sum("x"), "x double", 1e36, 1e36, 0.5
    ) == [pytest.approx(2e36)]


def test_non_finite_values_become_null_and_clip_preserves_nulls(spark):
    assert evaluate_expression(
        spark, numeric.finite_or_null("x"), "x double", math.nan, -math.inf, None, 2.0
    ) == [None, None, None, 2.0]
    assert evaluate_expression(
        spark, numeric.clip("x", 0.5, 1.3), "x double", 0.1, 1.0, 9.0, None
    ) == [0.5, 1.0, 1.3, None]


def test_soil_fertility(spark):
    soils = [
        (6.7, 54.3, 44.4, 136.1, 4.13),
        (6.7, 38.1, 30.9, 111.5, 2.4),
        (6.8, 48.7, 27.4, 107.0, 2.09),
        (7.0, None, None, None, 4.5),
        (8.4, 60.0, 50.0, 200.0, 5.4),
        (None, 40.0, 30.0, 100.0, 3.0),
    ]
    assert evaluate_expression(
        spark, agronomy.soil_fertility(), SOIL_SCHEMA, *soils
    ) == [0.9445, 0.7686, 0.8077, 1.0, 1.07, None]


def test_climate_risk(spark):
    cycles = [
        (0, 90, 4.9),
        (0, 106, 102.1),
        (12, 120, -150.0),
        (12, 120, None),
        (0, 90, 900.0),
        (1, 0, 5.0),
    ]
    risks = evaluate_expression(
        spark, agronomy.climate_risk("s", "d", "b"), "s int, d int, b double", *cycles
    )
    assert risks == [0.0082, 0.1702, 0.3, 0.55, 0.5, None]


def test_financial_and_efficiency_metrics(spark):
    schema = (
        "rendement_t_ha double, superficie_ha double, prix_moy_fcfa_kg double,"
        "engrais_kg_ha double, eau_irrigation_m3_ha double, pesticide_l_ha double"
    )
    cycles = [
        (1.47, 4.41, 123, 92.7, 445.6, 3.46),
        (27.8, 4.2, 293, 80.8, 507.9, 6.48),
        (2, None, None, 0, 10, 0),
    ]
    metrics = F.array(
        agronomy.harvested_tonnes(),
        agronomy.gross_revenue(),
        agronomy.input_cost(),
        agronomy.yield_per_hundred_units("engrais_kg_ha"),
    )
    assert evaluate_expression(spark, metrics, schema, *cycles) == [
        [6.48, 180810, 63375, 1.5858],
        [116.76, 8145400, 69875, 34.4059],
        [None, None, 500, None],
    ]


def test_stress_thresholds_are_exclusive_and_configurable(spark):
    schema = "temp_max double, temp_min double"
    days = [(35, 15), (35.1, 20), (30, 14.9), (None, 20), (None, 3)]
    assert evaluate_expression(
        spark, agronomy.temperature_stress_flag(), schema, *days
    ) == [0, 1, 1, 0, 1]
    assert evaluate_expression(
        spark,
        agronomy.temperature_stress_flag(Rules(hot_day=34, cold_day=0)),
        schema,
        *days,
    ) == [1, 1, 0, 0, 0]


def test_performance_levels(spark):
    levels = evaluate_expression(
        spark, agronomy.performance_level("x"), "x double", 4.999, 5, 19.999, 20, None
    )
    assert levels == ["Faible", "Moyen", "Moyen", "Élevé", None]


def test_climate_season_maps_every_month(spark):
    seasons = evaluate_expression(
        spark,
        dates.climate_season("d"),
        "d date",
        *(date(2023, month, 1) for month in range(1, 13)),
    )
    assert seasons == [
        *["Harmattan"] * 2,
        *["Grande Saison Sèche"] * 2,
        *["Grande Saison Pluies"] * 3,
        "Petite Saison Sèche",
        *["Petite Saison Pluies"] * 3,
        "Harmattan",
    ]


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    timestamp = datetime(2025, 1, 1, 7, tzinfo=timezone(timedelta(hours=1)))
    assert evaluate_expression(
        spark, dates.utc_timestamp_literal(timestamp), "x int", 0
    ) == [datetime(2025, 1, 1, 6)]
