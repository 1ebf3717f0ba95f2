"""Data quality checks on raw inputs: cleaning audit, missing data and serving table constraint violations."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.execution import union_all
from sillon.functions.dates import GROWING_SEASONS
from sillon.functions.numeric import as_flag
from sillon.operators.keyed import attach
from sillon.operators.weather import (
    DAY_KEY,
    IMPUTED_MEASURES,
    capped_measures,
    first_measures,
)
from sillon.rules import DEFAULT_RULES, Rules
from sillon.schemas import CYCLE_KEY


def audit_weather_cleaning(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count received, undated, duplicate and retained readings per site, and values capped, imputed or left null."""
    days = readings.groupBy(*DAY_KEY).agg(
        F.count("*").alias("received"), *first_measures()
    )
    has_date = F.isnotnull("jour")
    received_count = F.sum("received")
    retained_count = F.count("jour")
    undated_count = F.sum(F.col("received") * as_flag(~has_date))
    capped_count = sum(
        F.count_if(has_date & (value != F.col(name)))
        for name, value in capped_measures(rules).items()
    )
    null_counts = [F.count_if(has_date & F.isnull(name)) for name in IMPUTED_MEASURES]
    return days.groupBy("site_id").agg(
        received_count.alias("nb_recus"),
        undated_count.alias("nb_sans_jour"),
        (received_count - undated_count - retained_count).alias("nb_doublons"),
        retained_count.alias("nb_jours"),
        capped_count.alias("nb_plafonnes"),
        sum(count * as_flag(count < retained_count) for count in null_counts).alias(
            "nb_imputes"
        ),
        sum(count * as_flag(count == retained_count) for count in null_counts).alias(
            "nb_restes_nuls"
        ),
    )


def find_missing_date_ranges(
    sites: DataFrame, readings: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each site's contiguous date ranges with no readings from ``start`` to ``end``, with its coordinates."""
    # Each site's set is bounded by the length of the period, and partial aggregation deduplicates before the shuffle.
    observed_days = (
        readings.where(F.col("jour").between(start, end))
        .groupBy("site_id")
        .agg(F.sort_array(F.collect_set("jour")).alias("days"))
    )
    days = F.coalesce("days", F.array().cast("array<date>"))
    adjacent_day_pairs = F.arrays_zip(
        F.array_prepend(days, start - timedelta(days=1)).alias("earlier"),
        F.array_append(days, end + timedelta(days=1)).alias("later"),
    )
    return (
        sites.join(observed_days, "site_id", "left")
        .select("site_id", "latitude", "longitude", F.inline_outer(adjacent_day_pairs))
        .select(
            "site_id",
            F.date_add("earlier", 1).alias("debut"),
            F.date_sub("later", 1).alias("fin"),
            (F.datediff("later", "earlier") - 1).alias("nb_jours"),
            "latitude",
            "longitude",
        )
        .where(F.col("nb_jours") > 0)
    )


def find_constraint_violations(
    plots: DataFrame, readings: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Return one row per violated constraint (``regle``) and offending key (``cle``), with the key's row count."""

    def format_violations(counts: DataFrame, rule: Column, key: Column) -> DataFrame:
        return counts.select(
            rule.alias("regle"), key.alias("cle"), F.col("count").alias("nb_lignes")
        )

    plot_id = F.col("parcelle_id")
    is_duplicate = F.col("count") > 1
    is_undated = F.isnull("jour")
    plot_counts = plots.groupBy(plot_id).count()
    unmatched_plots = (
        cycles.where(plot_id.isNotNull())
        .groupBy(plot_id)
        .count()
        .join(plot_counts, "parcelle_id", "left_anti")
    )
    invalid_days = readings.groupBy(*DAY_KEY).count().where(is_undated | is_duplicate)
    day_rule = F.when(is_undated, "weather_day_null").otherwise("weather_day_repeated")
    return union_all(
        [
            format_violations(
                plot_counts.where(is_duplicate), F.lit("plot_key_repeated"), plot_id
            ),
            format_violations(invalid_days, day_rule, F.concat_ws("/", *DAY_KEY)),
            format_violations(unmatched_plots, F.lit("cycle_plot_unknown"), plot_id),
        ]
    )


def build_season_calendar(
    plots: DataFrame, readings: DataFrame, cycles: DataFrame, years: Sequence[int]
) -> DataFrame:
    """List each plot's standard growing seasons that have weather data, counting weather days and declared cycles."""
    day = F.col("jour")

    def build_season_struct(name: str, sowing_date: date, harvest_date: date) -> Column:
        fields = {
            "annee": sowing_date.year,
            "saison": name,
            "date_semis": sowing_date,
            "date_recolte": harvest_date,
        }
        return F.when(
            day.between(sowing_date, harvest_date),
            F.struct(*(F.lit(v).alias(k) for k, v in fields.items())),
        )

    season = F.coalesce(
        *(
            build_season_struct(name, date(year, *sowing), date(year, *harvest))
            for year in years
            for name, (sowing, harvest) in GROWING_SEASONS.items()
        )
    )
    coverage = (
        readings.where(day.between(date(min(years), 1, 1), date(max(years), 12, 31)))
        .select(*DAY_KEY, F.inline(F.array(season)))
        .where(F.isnotnull("saison"))
        .groupBy("site_id", "annee", "saison", "date_semis", "date_recolte")
        .agg(F.size(F.collect_set(day)).alias("nb_jours_meteo"))
    )
    distinct_plots = plots.select("parcelle_id", "site_id", "culture").distinct()
    plot_seasons = attach(distinct_plots, coverage, ["site_id"], "inner")
    return attach(plot_seasons, cycles.groupBy(*CYCLE_KEY).count(), CYCLE_KEY).select(
        *CYCLE_KEY,
        "site_id",
        "culture",
        "date_semis",
        "date_recolte",
        "nb_jours_meteo",
        F.coalesce("count", F.lit(0)).alias("nb_declares"),
    )
