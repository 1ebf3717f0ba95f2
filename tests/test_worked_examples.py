"""Test reports against hand-calculated results for a minimal farm dataset."""

import math
from datetime import date

import pytest

from sillon.cli import discover_plans
from tests.farms import LONG_RAINS, write_tables
from tests.helpers import collect_sorted

PLANS = discover_plans()


def make_reading(reading_id, day, **overrides):
    defaults = {
        "temp_max": 30,
        "temp_min": 20,
        "temp_moy": 25,
        "precipitation_mm": 4,
        "evapotranspiration": 64,
    }
    return (
        {"releve_id": reading_id, "site_id": 1, "jour": day and date(2024, 5, day)}
        | defaults
        | overrides
    )


def make_cycle(cycle_id, plot_id, crop, harvest_day, yield_t_ha):
    inputs = {"engrais_kg_ha": 100, "eau_irrigation_m3_ha": 200, "pesticide_l_ha": 2}
    period = {
        "date_semis": date(2024, 5, 1),
        "date_recolte": date(2024, 5, harvest_day),
    }
    identifiers = {
        "cycle_id": cycle_id,
        "site_id": 1,
        "parcelle_id": plot_id,
        "culture": crop,
    }
    return (
        identifiers
        | {"annee": 2024, "saison": LONG_RAINS, "rendement_t_ha": yield_t_ha}
        | period
        | inputs
    )


@pytest.fixture(scope="module")
def farm(tmp_path_factory):
    """Write the input tables for a minimal farm and return their directory.

    The daily water balance is -60 mm, so a two-day cycle triggers a water deficit alert.
    Day 2 is hot, and day 3 has missing values.
    Every cycle costs 35,000 + 10,000 + 5,000 FCFA per hectare. The mean maize price is 200; fonio has no price.
    """
    plot = {
        "parcelle_id": "A",
        "site_id": 1,
        "superficie_ha": 1.5,
        "culture": "Maïs",
        "ph_sol": 7,
    }
    quote = {"marche_id": 1, "culture": "Maïs"}
    tables = {
        "meteo": [
            make_reading(1, 1),
            make_reading(2, 2, temp_max=60, temp_moy=31),
            make_reading(3, 3, temp_moy=None, precipitation_mm=None),
            make_reading(4, 1, precipitation_mm=99),
            make_reading(5, None),
        ],
        "parcelles": [plot | {"matiere_organique_pct": 3.3}] * 2,
        "production": [
            make_cycle(1, "A", "Maïs", 1, 6),
            make_cycle(2, "A", "Maïs", 2, 3),
            make_cycle(3, "B", "Fonio", 1, 20),
        ],
        "marche": [
            quote
            | {
                "cotation_id": quote_id,
                "semaine": date(2024, 1, day),
                "prix_fcfa_kg": price,
            }
            for quote_id, (day, price) in enumerate([(14, 150), (7, 250), (14, None)])
        ],
        "scenarios": [
            {"scenario_id": 1, "culture": "Maïs"},
            {"scenario_id": 2, "culture": "Riz", "ph_sol": 9.1},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("farm"), tables)


EXPECTED = {
    "weather_cleaning_audit": [(1, 5, 1, 1, 3, 1, 2, 0)],
    "constraint_violations": [
        ("cycle_plot_unknown", "B", 1),
        ("plot_key_repeated", "A", 2),
        ("weather_day_null", "1", 1),
        ("weather_day_repeated", "1/2024-05-01", 2),
    ],
    "cycle_calendar": [
        ("A", 2024, LONG_RAINS, 1, "Maïs", date(2024, 5, 1), date(2024, 8, 15), 3, 2)
    ],
    "growing_condition_scores": [
        (1, 0.8, 1, 1.1, 0.88),
        (2, 0.8, 0.8, 1.1, 0.704),
        (3, 0.8, 1, None, None),
    ],
    "alert_yield_impact": [
        ("Fonio", 0, 0, 1, 20, None, 1),
        ("Maïs", 0, 0, 1, 6, 1_150_000, 1),
        ("Maïs", 1, 0, 1, 3, 550_000, 0.5),
    ],
    "alerts_by_plot": [("A", 1, 0), ("B", 0, 0)],
    "alerted_plots": [(1, "DEFICIT_HYDRIQUE", "A", 1)],
    "weather_kpis": [(1, 3, 27, 12, 1, -60)],
    "yield_by_crop": [("Fonio", 2, 1, 20), ("Maïs", 1, 2, 4.5)],
    "season_performance": [
        (2024, LONG_RAINS, f"2024 — {LONG_RAINS}", 3, 29 / 3, 850_000)
    ],
    "crop_economics": [("Fonio", None, 50, None), ("Maïs", 900, 50, 850)],
    "profitability_table": [
        ("Fonio", 2024, LONG_RAINS, 20, 0, None, 50_000, None),
        ("Maïs", 2024, LONG_RAINS, 5, 14, 900_000, 50_000, 850_000),
    ],
    "yield_class_mix": [
        ("Fonio", "Élevé", 1, 1),
        ("Maïs", "Faible", 1, 0.5),
        ("Maïs", "Moyen", 1, 0.5),
    ],
    "latest_prices": [
        (0, 1, "Maïs", 2, date(2024, 1, 14), 150),
        (1, 1, "Maïs", 3, date(2024, 1, 7), 250),
        (2, 1, "Maïs", 1, date(2024, 1, 14), None),
    ],
}


def assert_rows_approx_equal(actual, expected):
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, farm, name):
    assert_rows_approx_equal(collect_sorted(PLANS[name](spark, farm)), EXPECTED[name])


def test_scenario_validation(spark, farm):
    results = collect_sorted(
        PLANS["scenario_validation"](spark, farm),
        "ph_sol",
        "engrais_kg_ha",
        "accepte",
        "motifs",
    )
    assert results == [(6.5, 130, True, None), (9.1, 130, False, "culture,ph_sol")]
