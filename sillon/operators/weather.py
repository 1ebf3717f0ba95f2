"""Cleaning and resampling of daily weather.

Readings are shuffled once, by site; deduplication, medians and weekly aggregation all reuse that partitioning. To avoid
hot partitions, skewed sites are pre-aggregated to one row per calendar day, however many duplicates their members sent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions import agronomy, dates
from sillon.functions.numeric import (
    clip,
    exact_mean,
    exact_sum_or_zero,
    finite_or_null,
    round_half_up,
)
from sillon.functions.packing import pack, unpack
from sillon.functions.reuse import built_once
from sillon.operators.keyed import is_in_skewed_bucket, deduplicate_by_key
from sillon.rules import DEFAULT_RULES, Rules
from sillon.schemas import CLEAN_WEATHER, WEATHER_MEASURES

DAY_KEY = ("site_id", "jour")
IMPUTED_MEASURES = (
    "temp_max",
    "temp_min",
    "temp_moy",
    "precipitation_mm",
    "evapotranspiration",
)
MEDIAN_COLUMNS = {name: f"mediane_{name}" for name in IMPUTED_MEASURES}
# A site is skewed if its row count exceeds twice the mean of the top N sites in skewed buckets, where N is this value.
# Any other site holds at most 1/500 of the readings.
LARGEST_SITES = 1000
# Measures needed for alerts, additional ones for cycle summaries, and the rest. Unused groups are not shuffled.
_MEASURE_GROUPS = (
    ("temp_max", "temp_min", "precipitation_mm", "evapotranspiration"),
    ("temp_moy", "ensoleillement_h"),
    ("heures_pluie", "vent_max_kmh"),
)


@built_once
def first_measures() -> list[Column]:
    """Return aggregates that take each measure from the lowest ``releve_id``, replacing non-finite values with null."""
    return [
        finite_or_null(F.min_by(name, "releve_id")).alias(name)
        for name in WEATHER_MEASURES
    ]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the reading with the lowest ``releve_id`` for each site and day. Undated readings are dropped.

    The result is partitioned by site and sorted by day. Eagerly counts readings per site to detect skew.
    """
    dated_readings = readings.where(F.isnotnull("jour")).select(
        *DAY_KEY, "releve_id", *WEATHER_MEASURES
    )
    is_skewed = _is_skewed_site(dated_readings)
    pre_aggregated = (
        dated_readings.where(is_skewed)
        .groupBy(*DAY_KEY)
        .agg(F.min("releve_id").alias("releve_id"), *first_measures())
    )
    site_window = Window.partitionBy("site_id").orderBy(
        "jour", F.asc_nulls_last("releve_id")
    )
    return (
        dated_readings.where(~is_skewed)
        .unionByName(pre_aggregated)
        .transform(pack, *_MEASURE_GROUPS)
        .withColumn("_previous", F.lag("jour").over(site_window))
        .where(~F.col("jour").eqNullSafe(F.col("_previous")))
        .transform(unpack, *_MEASURE_GROUPS)
        .select(*DAY_KEY, "releve_id", *_measures_with_reading_id())
    )


def get_latest_downloads(downloaded_days: DataFrame) -> DataFrame:
    """Deduplicate by site and day, keeping the first occurrence in the latest response."""
    return deduplicate_by_key(
        downloaded_days, DAY_KEY, [F.desc("recu_le"), F.desc("reponse_id"), "rang"]
    )


@built_once
def day_features(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return expressions for the daily temperature stress flag, water balance, month, ISO week and climate season."""
    return {
        "stress_thermique": agronomy.temperature_stress_flag(rules),
        "bilan_hydrique": agronomy.water_balance(),
        "mois": F.month("jour"),
        "semaine": F.weekofyear("jour"),
        "saison": dates.climate_season("jour"),
    }


def add_daily_features(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the :func:`day_features` columns."""
    return days.withColumns(day_features(rules))


@built_once
def capped_measures(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return expressions that clip measures to their physical limits, for the measures that have any."""
    return {
        "temp_max": clip("temp_max", high=rules.highest_temperature),
        "temp_min": clip("temp_min", low=rules.lowest_temperature),
        "precipitation_mm": clip("precipitation_mm", low=0.0),
    }


def add_features_and_cap(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive daily features from the raw values, then cap values that are outside their physical limits."""
    return add_daily_features(days, rules).withColumns(capped_measures(rules))


def impute_with_site_medians(
    days: DataFrame, **pre_imputation_cols: Column
) -> DataFrame:
    """Impute missing temperatures, precipitation and evapotranspiration with the site's exact (lower) median.

    ``pre_imputation_cols`` are additional columns, evaluated against the values before imputation.
    """
    site_window = Window.partitionBy("site_id")
    medians = {
        median_col: _median(name).over(site_window)
        for name, median_col in MEDIAN_COLUMNS.items()
    }
    imputed_cols = {
        name: F.coalesce(name, median_col)
        for name, median_col in MEDIAN_COLUMNS.items()
    }
    return (
        days.withColumns(medians)
        .withColumns(imputed_cols | pre_imputation_cols)
        .drop(*medians)
    )


def site_medians(days: DataFrame) -> DataFrame:
    """Return the medians used by :func:`impute_with_site_medians`, one row per site with the ``MEDIAN_COLUMNS``.

    ``days`` should be partitioned by site: partial median aggregates buffer every value and are larger than the input.
    """
    return days.groupBy("site_id").agg(
        *(
            _median(name).alias(median_col)
            for name, median_col in MEDIAN_COLUMNS.items()
        )
    )


def impute_from_medians(days: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute part of the history like :func:`impute_with_site_medians`, using full-history :func:`site_medians`."""
    imputed_cols = {
        name: F.coalesce(name, median_col)
        for name, median_col in MEDIAN_COLUMNS.items()
    }
    return (
        days.join(medians, "site_id", "left")
        .withColumns(imputed_cols)
        .select(*days.columns)
    )


def clean_daily_weather(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive features, cap and impute weather that is already deduplicated by site and day.

    Capping is monotonic, so the capped median equals the median of the capped values. Only the measures therefore
    need to be shuffled by site, and all derived columns are computed after the shuffle.
    """
    imputed = impute_with_site_medians(days, **day_features(rules))
    return imputed.withColumns(capped_measures(rules)).select(*CLEAN_WEATHER.names)


def clean_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate and clean raw readings, returning one row per site and day."""
    return clean_daily_weather(deduplicate_readings(readings), rules)


def resample_to_weeks(days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate temperatures, rain, stress days, water balance and ``extra_aggs`` per site and Monday-start week."""
    return days.groupBy("site_id", dates.week_start("jour").alias("semaine_debut")).agg(
        round_half_up(exact_mean("temp_moy"), 2).alias("temp_moy"),
        round_half_up(F.max("temp_max"), 2).alias("temp_max"),
        round_half_up(F.min("temp_min"), 2).alias("temp_min"),
        round_half_up(exact_sum_or_zero("precipitation_mm"), 2).alias("pluie_totale"),
        F.sum("stress_thermique").alias("jours_stress"),
        round_half_up(exact_sum_or_zero("bilan_hydrique"), 2).alias("bilan_hydrique"),
        *extra_aggs,
    )


def summarize_site_climate(days: DataFrame) -> DataFrame:
    """Compute summary weather statistics for each site over its full history."""
    return days.groupBy("site_id").agg(
        F.count("*").alias("nb_jours"),
        F.avg("temp_moy").alias("temp_moy"),
        F.coalesce(F.sum("precipitation_mm"), F.lit(0.0)).alias("pluie_totale_mm"),
        F.sum("stress_thermique").alias("jours_stress"),
        F.avg("bilan_hydrique").alias("bilan_hydrique_moy"),
    )


def _is_skewed_site(readings: DataFrame) -> Column:
    """Return a predicate matching readings whose ``site_id`` is skewed or null."""
    counts = (
        readings.where(
            F.isnotnull("site_id") & is_in_skewed_bucket(readings, ["site_id"])
        )
        .groupBy("site_id")
        .count()
    )
    top_site_counts = dict(
        counts.orderBy(F.desc("count"), "site_id").limit(LARGEST_SITES).collect()
    )
    skew_threshold = 2 * sum(top_site_counts.values()) / LARGEST_SITES
    return F.isnull("site_id") | F.col("site_id").isin(
        [site for site, count in top_site_counts.items() if count > skew_threshold]
    )


@built_once
def _measures_with_reading_id() -> list[Column]:
    """Return row-level equivalents of :func:`first_measures`: null if non-finite or if ``releve_id`` is null."""
    return [
        F.when(F.isnotnull("releve_id"), finite_or_null(name)).alias(name)
        for name in WEATHER_MEASURES
    ]


def _median(name: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name})")
