"""Enrichment of crop cycles with weather, soil and prices.

The three steps are independent, so a report composes only those it needs and reads only their inputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions import agronomy
from sillon.functions.numeric import (
    clip,
    exact_mean,
    exact_sum,
    finite_or_null,
    finite_columns,
    as_flag,
    round_half_up,
)
from sillon.functions.reuse import built_once
from sillon.operators.intervals import with_period_aggregates
from sillon.operators.keyed import all_not_null, attach, hint_hash_join_if_large
from sillon.rules import DEFAULT_RULES, Rules
from sillon.schemas import CYCLE_MEASURES, ENRICHED_CYCLES, SOIL_TEST_COLUMNS

PRICE_KEY = ("culture", "annee")


def nullify_non_finite_measures(cycles: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the yield and farm input columns with null."""
    return cycles.withColumns(finite_columns(*CYCLE_MEASURES))


def score_plots(plots: DataFrame) -> DataFrame:
    """Deduplicate plots and add the soil fertility index. Rows sharing a plot id are assumed to be identical."""
    return (
        plots.dropDuplicates(["parcelle_id"])
        .withColumns(
            finite_columns(
                "superficie_ha", *SOIL_TEST_COLUMNS, "capacite_retention_eau"
            )
        )
        .withColumn("indice_fertilite_sol", agronomy.soil_fertility())
    )


def annual_prices(quotes: DataFrame) -> DataFrame:
    """Return the mean price in whole francs and the quote count per crop and calendar year. Supports streaming."""
    price = finite_or_null("prix_fcfa_kg")
    return (
        quotes.where(all_not_null(["culture", "semaine"]))
        .groupBy("culture", F.year("semaine").alias("annee"))
        .agg(
            round_half_up(exact_mean(price), 0).alias("prix_moy_fcfa_kg"),
            F.count(price).alias("nb_cotations"),
        )
    )


def with_weather_summary(cycles: DataFrame, days: DataFrame) -> DataFrame:
    """Add eight aggregates of the cleaned daily weather between sowing and harvest."""
    return with_period_aggregates(cycles, days, **_weather_aggregates())


def with_weather(
    cycles: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the weather summary, plus climate risk, water efficiency and alert flags derived from its rounded values."""
    return with_weather_summary(cycles, days).withColumns(_weather_indicators(rules))


def with_alert_flags(
    cycles: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add only the :func:`with_weather` columns that alerts need.

    The only measures required in ``days`` are the heat stress flag and the water balance.
    """
    aggregates = {
        name: _weather_aggregates()[name]
        for name in ("meteo_jours_stress", "meteo_bilan_hydrique")
    }
    return with_period_aggregates(cycles, days, **aggregates).withColumns(
        _alert_flags(rules)
    )


def with_plot(cycles: DataFrame, plots: DataFrame) -> DataFrame:
    """Add the plot's area, soil and fertility, and the tonnes harvested. Crop and site are taken from the cycle."""
    plot_lookup = hint_hash_join_if_large(score_plots(plots).drop("site_id", "culture"))
    return attach(cycles, plot_lookup, ["parcelle_id"]).withColumn(
        "production_totale_t", agronomy.harvested_tonnes()
    )


def with_economics(
    cycles: DataFrame, quotes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the crop's mean annual price, revenue, input cost and margin per hectare, and fertiliser efficiency."""
    priced = attach(cycles, annual_prices(quotes).drop("nb_cotations"), PRICE_KEY)
    return priced.withColumns(_financial_indicators(rules))


def enrich_cycles(
    cycles: DataFrame,
    days: DataFrame,
    plots: DataFrame,
    quotes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one denormalized row per cycle from raw cycles, plots and quotes and the cleaned weather ``days``.

    Weather indicators are derived after the joins to keep those columns out of the shuffles.
    """
    return (
        nullify_non_finite_measures(cycles)
        .transform(with_weather_summary, days)
        .transform(with_plot, plots)
        .transform(with_economics, quotes, rules)
        .withColumns(_weather_indicators(rules))
        .select(*ENRICHED_CYCLES.names)
    )


def with_growth_factors(
    cycles: DataFrame, days: DataFrame, plots: DataFrame
) -> DataFrame:
    """Add plot attributes, the rain, heat and soil growth factors, and the product of those factors.

    The factors are rounded to 3 decimal places. Their unrounded product is clipped to [0.5, 1.4].
    """
    conditions = with_period_aggregates(
        cycles,
        days,
        mean_rain=exact_mean("precipitation_mm"),
        stress_share=F.avg("stress_thermique"),
    )
    rain = agronomy.rain_score("mean_rain")
    heat = agronomy.heat_score("stress_share")
    soil = agronomy.soil_score()
    return with_plot(conditions, plots).withColumns(
        {
            "score_meteo": round_half_up(rain, 3),
            "score_stress_thermique": round_half_up(heat, 3),
            "score_sol": round_half_up(soil, 3),
            "score_global": clip(rain * heat * soil, 0.5, 1.4),
        }
    )


@built_once
def _weather_aggregates() -> dict[str, Column]:
    return {
        "meteo_temp_moy_cycle": round_half_up(exact_mean("temp_moy"), 2),
        "meteo_temp_max_max": round_half_up(F.max("temp_max"), 2),
        "meteo_jours_stress": F.sum("stress_thermique").cast("int"),
        "meteo_pluie_totale_mm": round_half_up(exact_sum("precipitation_mm"), 1),
        "meteo_pluie_moy_mm": round_half_up(exact_mean("precipitation_mm"), 2),
        "meteo_bilan_hydrique": round_half_up(exact_sum("bilan_hydrique"), 1),
        "meteo_etp_totale": round_half_up(exact_sum("evapotranspiration"), 1),
        "meteo_ensoleillement_moy_h": round_half_up(exact_mean("ensoleillement_h"), 2),
    }


@built_once
def _weather_indicators(rules: Rules) -> dict[str, Column]:
    risk = agronomy.climate_risk(
        "meteo_jours_stress", agronomy.cycle_duration(), "meteo_bilan_hydrique", rules
    )
    water_efficiency = agronomy.yield_per_hundred_units("meteo_pluie_totale_mm")
    return {
        "score_risque_climatique": risk,
        "efficience_eau": water_efficiency,
        **_alert_flags(rules),
    }


def _alert_flags(rules: Rules) -> dict[str, Column]:
    return {
        "alerte_deficit_hydrique": as_flag(
            F.col("meteo_bilan_hydrique") < rules.water_deficit
        ),
        "alerte_stress_thermique": as_flag(
            F.col("meteo_jours_stress") > rules.stress_days
        ),
    }


@built_once
def _financial_indicators(rules: Rules) -> dict[str, Column]:
    revenue = agronomy.gross_revenue()
    cost = agronomy.input_cost(rules)
    return {
        "revenu_brut_fcfa_ha": revenue,
        "cout_intrants_fcfa_ha": cost,
        "marge_nette_fcfa_ha": revenue - cost,
        "efficience_engrais": agronomy.yield_per_hundred_units("engrais_kg_ha"),
    }
