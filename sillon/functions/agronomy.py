"""Soil, climate and financial formulas. Functions without column arguments use the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillon.functions.numeric import as_column, clip, as_flag, round_half_up
from sillon.functions.reuse import built_once
from sillon.rules import DEFAULT_RULES, Rules

# Fertility index terms: (column name, weight, ideal level, whether the contribution is capped at the ideal level).
FERTILITY_TERMS = (
    ("ph_sol", 0.25, 7.0, False),
    ("azote_n_ppm", 0.30, 50.0, True),
    ("phosphore_p_ppm", 0.20, 40.0, True),
    ("potassium_k_ppm", 0.15, 180.0, True),
    ("matiere_organique_pct", 0.10, 4.5, False),
)


def temperature_stress_flag(rules: Rules = DEFAULT_RULES) -> Column:
    """Return 1 if the day's temperature crosses the heat or cold stress threshold, else 0."""
    return as_flag(
        (F.col("temp_max") > rules.hot_day) | (F.col("temp_min") < rules.cold_day)
    )


def water_balance() -> Column:
    """Return daily precipitation minus evapotranspiration, in mm."""
    return F.col("precipitation_mm") - F.col("evapotranspiration")


def cycle_duration() -> Column:
    """Return the number of days from sowing to harvest."""
    return F.datediff("date_recolte", "date_semis")


@built_once
def soil_fertility(**assumed: float) -> Column:
    """Return the weighted sum of measured-to-ideal soil ratios, to 4 decimals. Very good soil scores about 1.

    Null nutrient values are not penalized. The index is null if pH or organic matter is null.
    Values in ``assumed`` override the columns of the same name.
    """
    index = F.lit(0.0)
    for col_name, weight, ideal, is_capped in FERTILITY_TERMS:
        ratio = F.lit(assumed.get(col_name, F.col(col_name))) / ideal
        index += weight * (F.least(ratio, F.lit(1.0)) if is_capped else ratio)
    return round_half_up(index, 4)


def climate_risk(
    stress_days: Column | str,
    duration: Column | str,
    balance: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Return the mean of a cycle's stress-day ratio and normalized water imbalance, to 4 decimals.

    Surpluses and deficits are weighted equally, and a null balance is treated as extreme.
    """
    temperature_risk = F.try_divide(stress_days, duration)
    water_risk = F.least(F.abs(balance) / rules.extreme_balance, F.lit(1.0))
    return round_half_up((temperature_risk + water_risk) / 2, 4)


def yield_per_hundred_units(resource: Column | str) -> Column:
    """Return the yield in t/ha per 100 units of a resource, to 4 decimals, or null if none was used."""
    return round_half_up(F.try_divide(F.col("rendement_t_ha") * 100, resource), 4)


def harvested_tonnes() -> Column:
    """Return the plot's total harvest in tonnes, to 2 decimals."""
    return round_half_up(F.col("rendement_t_ha") * F.col("superficie_ha"), 2)


def gross_revenue() -> Column:
    """Return the revenue per hectare at the annual mean price per kilogram, rounded to whole francs."""
    return round_half_up(F.col("rendement_t_ha") * 1000 * F.col("prix_moy_fcfa_kg"), 0)


def input_cost(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the per-hectare cost of fertiliser, irrigation and pesticide, rounded to whole francs."""
    unit_prices = {
        "engrais_kg_ha": rules.fertiliser_price,
        "eau_irrigation_m3_ha": rules.irrigation_price,
        "pesticide_l_ha": rules.pesticide_price,
    }
    return round_half_up(
        sum(F.col(quantity_col) * price for quantity_col, price in unit_prices.items()),
        0,
    )


def performance_level(
    tonnes_per_hectare: Column | str, rules: Rules = DEFAULT_RULES
) -> Column:
    """Classify a yield as 'Faible', 'Moyen' or 'Élevé', using the same thresholds for all crops."""
    yield_col = as_column(tonnes_per_hectare)
    return (
        F.when(yield_col >= rules.high_yield, "Élevé")
        .when(yield_col >= rules.average_yield, "Moyen")
        .when(yield_col.isNotNull(), "Faible")
    )


def rain_score(mean_daily_rain: Column | str) -> Column:
    """Return the rainfall growth factor: 1 at 5 mm per day, clipped to [0.5, 1.3]."""
    return clip(as_column(mean_daily_rain) / 5, 0.5, 1.3)


def heat_score(stress_day_ratio: Column | str) -> Column:
    """Return the temperature growth factor: 1 with no stress days, 0.6 if every day is a stress day."""
    return 1 - 0.4 * as_column(stress_day_ratio)


def soil_score() -> Column:
    """Return the soil growth factor: 1 at pH 7 with 3% organic matter."""
    return (F.col("ph_sol") / 7) * (F.col("matiere_organique_pct") / 3)
