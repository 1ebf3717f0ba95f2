"""Water deficit and heat stress alerts, derived from cycles enriched with weather summaries and alert flags."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.dates import utc_timestamp_literal
from sillon.functions.numeric import from_fixed_point, round_half_up, to_fixed_point
from sillon.operators.intervals import (
    PERIOD_KEYS,
    day_block,
    join_days_to_periods,
    get_distinct_periods,
)
from sillon.operators.keyed import all_not_null, attach
from sillon.rules import DEFAULT_RULES, Rules

WATER_ALERT = "DEFICIT_HYDRIQUE"
HEAT_ALERT = "STRESS_THERMIQUE"
NO_ALERT = "AUCUNE"
WATER_FLAG = "alerte_deficit_hydrique"
HEAT_FLAG = "alerte_stress_thermique"

# Severity and message template per alert type. The template is formatted with the measured value.
ALERT_TEMPLATES = {
    WATER_ALERT: ("CRITIQUE", "Bilan hydrique de %.1f mm — irrigation urgente"),
    HEAT_ALERT: ("AVERTISSEMENT", "%.0f jours de stress thermique détectés"),
}

CYCLE_LABEL_COLUMNS = (
    "cycle_id",
    "site_id",
    "parcelle_id",
    "culture",
    "annee",
    "saison",
)

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# Plot ids are grouped by a prefix of this length for sorting. The plot registry has at most 1000 ids per prefix.
_ID_PREFIX_LENGTH = 7


def evaluate_alert_checks(cycles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per cycle and alert type, with the measured value, the threshold and an ``active`` flag."""

    def build_check(
        alert_type: str, flag_col: str, measure_col: str, threshold: float
    ) -> Column:
        severity, message = ALERT_TEMPLATES[alert_type]
        value = F.col(measure_col).cast("double")
        return F.struct(
            F.lit(alert_type).alias("type_alerte"),
            F.lit(severity).alias("severite"),
            F.lit(message).alias("message"),
            value.alias("valeur"),
            F.lit(float(threshold)).alias("seuil"),
            (F.col(flag_col) == 1).alias("active"),
        )

    checks = F.array(
        build_check(
            WATER_ALERT, WATER_FLAG, "meteo_bilan_hydrique", rules.water_deficit
        ),
        build_check(HEAT_ALERT, HEAT_FLAG, "meteo_jours_stress", rules.stress_days),
    )
    return cycles.select(*CYCLE_LABEL_COLUMNS, F.inline(checks)).withColumn(
        "message", F.printf("message", "valeur")
    )


def build_raised_alerts(
    cycles: DataFrame, raised_at: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one unresolved alert per cycle and active flag, timestamped with ``raised_at`` (default: now)."""
    active = evaluate_alert_checks(cycles, rules).where("active").drop("active")
    return active.withColumns(
        {"date_alerte": utc_timestamp_literal(raised_at), "resolue": F.lit(False)}
    )


def filter_cycles_with_alerts(cycles: DataFrame) -> DataFrame:
    """Return the cycles with either alert flag set, along with the underlying measures."""
    measure_cols = (
        "rendement_t_ha",
        "meteo_bilan_hydrique",
        "meteo_jours_stress",
        WATER_FLAG,
        HEAT_FLAG,
    )
    flagged = cycles.where((F.col(WATER_FLAG) == 1) | (F.col(HEAT_FLAG) == 1))
    return flagged.select(*CYCLE_LABEL_COLUMNS, *measure_cols).drop("site_id")


def compute_alert_shares(cycles: DataFrame) -> DataFrame:
    """Return the count and share of cycles with a water alert, a heat alert, or neither. A cycle may have both."""
    water = F.col(WATER_FLAG) == 1
    heat = F.col(HEAT_FLAG) == 1
    categories = {WATER_ALERT: water, HEAT_ALERT: heat, NO_ALERT: ~water & ~heat}
    return (
        cycles.agg(
            F.count("*").alias("total"),
            *(F.count_if(cond).alias(name) for name, cond in categories.items()),
        )
        .unpivot("total", list(categories), "categorie", "nb_cycles")
        .select(
            "categorie",
            "nb_cycles",
            F.try_divide("nb_cycles", "total").alias("proportion"),
        )
    )


def count_alerts_by_plot(cycles: DataFrame) -> DataFrame:
    """Count water and heat alerts for every plot that has a cycle."""
    valid = cycles.where(F.isnotnull("parcelle_id"))
    return valid.groupBy("parcelle_id").agg(
        F.sum(WATER_FLAG).alias("hydrique"), F.sum(HEAT_FLAG).alias("thermique")
    )


def alerted_plots(alerts: DataFrame) -> DataFrame:
    """Count alerts per farm, type and plot. Unlike :func:`list_alerted_plots_by_farm`, this scales to any farm size."""
    return alerts.groupBy("site_id", "type_alerte", "parcelle_id").agg(
        F.count("*").alias("nb_alertes")
    )


def list_alerted_plots_by_farm(alerts: DataFrame) -> DataFrame:
    """Return the alert count and a sorted, comma-separated list of all affected plots per farm and alert type.

    Uses a two-stage aggregation: ids sharing a prefix are sorted and concatenated in parallel, so the final task for
    a farm only has to order the prebuilt chunks.
    """

    def join_with_commas(strings: Column) -> Column:
        return F.array_join(strings, ", ")

    chunks = (
        alerted_plots(alerts)
        .groupBy(
            "site_id",
            "type_alerte",
            F.substring("parcelle_id", 1, _ID_PREFIX_LENGTH).alias("stem"),
        )
        .agg(
            F.sum("nb_alertes").alias("nb_alertes"),
            F.count("parcelle_id").alias("nb_parcelles"),
            join_with_commas(F.sort_array(F.collect_list("parcelle_id"))).alias("ids"),
        )
    )
    chunk = F.when(F.isnotnull("stem"), F.struct("stem", "ids"))
    return chunks.groupBy("site_id", "type_alerte").agg(
        F.sum("nb_alertes").alias("nb_alertes"),
        F.sum("nb_parcelles").alias("nb_parcelles"),
        join_with_commas(F.sort_array(F.collect_list(chunk))["ids"]).alias("parcelles"),
    )


def summarize_alert_coverage(alerts: DataFrame) -> DataFrame:
    """Return the alert count and approximate distinct plot and farm counts per alert type, crop and year."""

    def approx_distinct(column: str) -> Column:
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, _SKETCH_BITS))

    return (
        alerts.where(all_not_null(["culture", "annee"]))
        .groupBy("type_alerte", "culture", "annee")
        .agg(
            F.count("*").alias("nb_alertes"),
            approx_distinct("parcelle_id").alias("nb_parcelles"),
            approx_distinct("site_id").alias("nb_sites"),
        )
    )


def find_alert_onsets(
    cycles: DataFrame, days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the date each cycle first crossed each alert threshold, and its minimum running water balance.

    Running totals require a period's days in date order. Periods with the same site and sowing date block share one
    sorted array that covers them all, which avoids shuffling and sorting the days again for every period.
    """
    block_keys = ["site_id", "sowing_block"]
    periods = get_distinct_periods(cycles).withColumn(
        "sowing_block", day_block("date_semis")
    )
    date_ranges = periods.groupBy(*block_keys).agg(
        F.min("date_semis").alias("date_semis"),
        F.max("date_recolte").alias("date_recolte"),
    )
    balance = F.when(
        F.isnotnull("bilan_hydrique"),
        F.struct("jour", to_fixed_point("bilan_hydrique").alias("balance")),
    )
    daily_series = (
        join_days_to_periods(date_ranges, days)
        .groupBy(*block_keys)
        .agg(
            F.sort_array(F.collect_list(balance)).alias("balances"),
            F.sort_array(
                F.collect_list(F.when(F.col("stress_thermique") == 1, F.col("jour")))
            ).alias("stress_days"),
        )
    )

    def is_in_period(day: Column) -> Column:
        return day.between(F.col("date_semis"), F.col("date_recolte"))

    # Alerts compare the balance rounded to 0.1 mm, so the equivalent unrounded cutoff is 0.05 mm below the threshold.
    cutoff = to_fixed_point(F.lit(rules.water_deficit - 0.05))
    onsets = (
        periods.hint("shuffle_hash")
        .join(daily_series, block_keys)
        .withColumn(
            "balances", F.filter("balances", lambda day: is_in_period(day["jour"]))
        )
        .withColumn("lowest", _min_running_total(F.col("balances.balance")))
        .select(
            *PERIOD_KEYS,
            F.when(
                F.col("lowest") <= cutoff,
                _first_day_at_or_below(F.col("balances"), cutoff),
            ).alias("jour_deficit"),
            round_half_up(from_fixed_point(F.col("lowest")), 1).alias("bilan_min"),
            F.get(F.filter("stress_days", is_in_period), rules.stress_days).alias(
                "jour_stress"
            ),
        )
    )
    return attach(
        cycles.select("cycle_id", *PERIOD_KEYS),
        onsets.hint("shuffle_hash"),
        PERIOD_KEYS,
    ).drop(*PERIOD_KEYS)


def _min_running_total(values: Column) -> Column:
    """Return the minimum prefix sum of an array, or null if it is empty.

    Folds from the right, adding to each value the minimum prefix sum of the values after it, if that is negative.
    """
    initial = F.lit(None).cast("double")
    return F.aggregate(
        F.reverse(values), initial, lambda acc, x: x + F.least(acc, F.lit(0.0))
    )


def _first_day_at_or_below(days: Column, threshold: Column) -> Column:
    """Return the first date on which the running balance is at or below ``threshold``. Assumes there is one."""

    def accumulate(acc: Column, day: Column) -> Column:
        updated = F.struct(
            day["jour"].alias("jour"),
            (acc["balance"] + day["balance"]).alias("balance"),
        )
        return F.when(acc["balance"] <= threshold, acc).otherwise(updated)

    return F.aggregate(F.slice(days, 2, F.size(days)), F.get(days, 0), accumulate)[
        "jour"
    ]
