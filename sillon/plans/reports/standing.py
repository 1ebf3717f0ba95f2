"""Predefined reports: lookup queries with fixed filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.reports.lookups import cycles_filtered, latest_weather, plots_by_crop
from sillon.plans.reports.performance import fertility_by_plot

MAIN_CROPS = ("Maïs", "Tomate", "Manioc", "Haricot", "Sorgho")


def maize_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plots whose usual crop is maize."""
    return plots_by_crop(spark, data_dir, crop="Maïs")


def tomato_cycles_of_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of enriched tomato cycles for 2024."""
    return cycles_filtered(spark, data_dir, year=2024, crop="Tomate")


def growing_season_weather_of_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest 90 days of cleaned weather for each site from May to November 2024."""
    return latest_weather(
        spark, data_dir, start=date(2024, 5, 1), end=date(2024, 11, 30)
    )


def main_crop_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the soil fertility of plots that grew any of the five main crops."""
    return fertility_by_plot(spark, data_dir, MAIN_CROPS)
