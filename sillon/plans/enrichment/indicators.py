"""Individual enrichment steps, each computed from only the inputs it needs."""

from pyspark.sql import DataFrame, SparkSession

from sillon.operators import enrichment
from sillon.plans.inputs import FarmData
from sillon.schemas import CYCLE_WEATHER


def cycle_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cycle's weather between sowing and harvest."""
    data = FarmData(spark, data_dir)
    cycle_weather = enrichment.with_weather_summary(data.cycles(), data.clean_weather())
    return cycle_weather.select("cycle_id", "site_id", *CYCLE_WEATHER.names)


def annual_crop_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean market price per crop and calendar year."""
    return enrichment.annual_prices(FarmData(spark, data_dir).quotes())


def soil_fertility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the soil fertility of every plot."""
    plots = enrichment.score_plots(FarmData(spark, data_dir).plots())
    return plots.select("parcelle_id", "site_id", "indice_fertilite_sol")


def cycle_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production in tonnes, price, revenue, input cost and margin for each cycle."""
    financial_cols = (
        "prix_moy_fcfa_kg",
        "revenu_brut_fcfa_ha",
        "cout_intrants_fcfa_ha",
        "marge_nette_fcfa_ha",
    )
    cycles = FarmData(spark, data_dir).cycles_with(plot=True, economics=True)
    return cycles.select("cycle_id", "production_totale_t", *financial_cols)


def growing_condition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the suitability of rainfall, temperature and soil for each cycle."""
    data = FarmData(spark, data_dir)
    scored = enrichment.with_growth_factors(
        data.cycles(), data.clean_weather(), data.plots()
    )
    return scored.select(
        "cycle_id", "score_meteo", "score_stress_thermique", "score_sol", "score_global"
    )
