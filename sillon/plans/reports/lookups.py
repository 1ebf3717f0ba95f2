"""Lookup queries for plots, cycles, weather, alerts and prices. An omitted filter matches all rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import materialize
from sillon.operators import lookups
from sillon.operators.enrichment import enrich_cycles
from sillon.operators.weather import clean_readings
from sillon.plans.inputs import FarmData


def plots_by_crop(
    spark: SparkSession, data_dir: str, crop: str | None = None
) -> DataFrame:
    """List plots with their soil data, optionally filtered by crop."""
    return lookups.list_plots(FarmData(spark, data_dir).plots(), crop)


def cycles_filtered(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    crop: str | None = None,
    plot: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return a page of enriched cycles filtered by year, crop and plot."""
    data = FarmData(spark, data_dir)
    if data.stored:
        return lookups.get_cycle_page(data.enriched(), year, crop, plot, limit)
    page_df = materialize(
        lookups.get_cycle_page(data.cycles(), year, crop, plot, limit)
    )

    def filter_by_page_keys(df: DataFrame, join_key: str) -> DataFrame:
        # A page has at most MAX_CYCLES_PER_PAGE rows, so broadcast its keys to prune large tables before any shuffle.
        return df.join(F.broadcast(page_df.select(join_key)), join_key, "left_semi")

    weather_df = clean_readings(filter_by_page_keys(data.readings(), "site_id"))
    return enrich_cycles(
        page_df,
        weather_df,
        filter_by_page_keys(data.plots(), "parcelle_id"),
        data.quotes(),
    )


def latest_weather(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    limit: int = 90,
) -> DataFrame:
    """List the latest days of cleaned weather for each site within a date range."""
    return lookups.get_latest_days(
        FarmData(spark, data_dir).clean_weather(), start, end, limit
    )


def alerts_by_state(
    spark: SparkSession, data_dir: str, resolved: bool = False
) -> DataFrame:
    """List the stored open (or resolved) alerts, ranked newest first."""
    return lookups.list_alerts_by_status(FarmData(spark, data_dir).alerts(), resolved)


def latest_prices(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the latest quotes for each crop and market."""
    return lookups.get_latest_quotes(FarmData(spark, data_dir).quotes(), count)
