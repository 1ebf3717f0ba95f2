"""Yield, profitability and weather KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sillon.operators import performance
from sillon.operators.enrichment import score_plots
from sillon.operators.lookups import filter_by_crops
from sillon.operators.weather import summarize_site_climate
from sillon.plans.inputs import FarmData


def plot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yield, margin, fertility and alerts per plot, crop and year; register view v_performance_parcelle."""
    return performance.register_performance_view(FarmData(spark, data_dir).enriched())


def performance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all plot, crop and year results by mean yield, across the network and within each farm."""
    return performance.rank_by_yield(
        performance.plot_results(FarmData(spark, data_dir).enriched())
    )


def farm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yield, mean margin, plot count and alert counts per farm."""
    return performance.compute_farm_kpis(
        FarmData(spark, data_dir).cycles_with(weather=True, economics=True)
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-level KPIs across all crop cycles."""
    return performance.compute_network_kpis(FarmData(spark, data_dir).enriched())


def weather_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather KPIs over each site's full history."""
    return summarize_site_climate(FarmData(spark, data_dir).clean_weather())


def yield_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crops grown, in ascending order of mean yield."""
    return performance.rank_crops_by_yield(FarmData(spark, data_dir).cycles_with())


def yield_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crop's cycles by performance level."""
    return performance.compute_performance_distribution(
        FarmData(spark, data_dir).cycles_with()
    )


def season_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yield and margin per year and season."""
    return performance.summarize_by_season(
        FarmData(spark, data_dir).cycles_with(economics=True)
    )


def fertility_by_plot(
    spark: SparkSession, data_dir: str, crops: Sequence[str] | None = None
) -> DataFrame:
    """Return the soil fertility of plots that grew any of ``crops`` (all crops by default)."""
    data = FarmData(spark, data_dir)
    soil_df = data.enriched() if data.stored else score_plots(data.plots())
    return performance.summarize_plot_fertility(
        filter_by_crops(data.cycles_with(), crops), soil_df
    )


def crop_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crop's mean revenue, input cost and margin per hectare, in thousands of francs."""
    return performance.summarize_crop_financials(
        FarmData(spark, data_dir).cycles_with(economics=True)
    )


def profitability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tonnage, yield, revenue, cost and margin per crop, year and season."""
    return performance.summarize_profitability(
        FarmData(spark, data_dir).cycles_with(plot=True, economics=True)
    )
