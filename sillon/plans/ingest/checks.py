"""Reports on the completeness and consistency of the raw data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sillon.operators import quality
from sillon.sources.raw import RawInputs

# The period for which weather is collected.
COLLECTION_START = date(2023, 1, 1)
COLLECTION_END = date(2024, 12, 31)
COLLECTION_YEARS = range(COLLECTION_START.year, COLLECTION_END.year + 1)


def weather_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather rows and values that cleaning drops or changes, per site."""
    return quality.audit_weather_cleaning(RawInputs(spark, data_dir).readings())


def weather_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = COLLECTION_START,
    end: date = COLLECTION_END,
) -> DataFrame:
    """List the date ranges for which each site's weather needs a backfill."""
    raw = RawInputs(spark, data_dir)
    return quality.find_missing_date_ranges(raw.sites(), raw.readings(), start, end)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate plots, duplicate or undated weather readings, and cycles that reference unknown plots."""
    raw = RawInputs(spark, data_dir)
    return quality.find_constraint_violations(raw.plots(), raw.readings(), raw.cycles())


def cycle_calendar(
    spark: SparkSession, data_dir: str, years: Sequence[int] = COLLECTION_YEARS
) -> DataFrame:
    """List each plot's standard growing seasons to show which have weather data but no declared cycle."""
    raw = RawInputs(spark, data_dir)
    return quality.build_season_calendar(
        raw.plots(), raw.readings(), raw.cycles(), years
    )
