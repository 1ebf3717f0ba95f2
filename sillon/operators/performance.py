"""Yield and profit reports over enriched cycles. Each report reads only the columns it references."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sillon.execution import materialize
from sillon.functions.agronomy import performance_level
from sillon.functions.numeric import exact_mean, exact_sum_or_zero, round_half_up
from sillon.operators.alerts import HEAT_FLAG, WATER_FLAG
from sillon.operators.keyed import all_not_null
from sillon.operators.ordering import with_row_number, with_descending_ranks
from sillon.rules import DEFAULT_RULES, Rules

PERFORMANCE_VIEW = "v_performance_parcelle"
PERFORMANCE_KEY = ("site_id", "parcelle_id", "culture", "annee")


def plot_results(cycles: DataFrame) -> DataFrame:
    """Aggregate mean yield, margin and fertility, plus alert counts, per farm, plot, crop and year."""
    mean_fertility = exact_mean("indice_fertilite_sol", 4).alias("fertilite_moy")
    return cycles.groupBy(*PERFORMANCE_KEY).agg(
        *_yield_and_margin_aggs(), mean_fertility, *_alert_count_aggs()
    )


def register_performance_view(cycles: DataFrame) -> DataFrame:
    """Register :func:`plot_results` as the temporary view ``v_performance_parcelle`` and return the DataFrame."""
    results = plot_results(cycles)
    results.createOrReplaceTempView(PERFORMANCE_VIEW)
    return results


def rank_by_yield(results: DataFrame) -> DataFrame:
    """Round :func:`plot_results` to 2 decimals and rank by yield overall (``rang``) and per farm (``rang_site``)."""
    mean_cols = ("rendement_moy", "marge_moy", "fertilite_moy")
    rounded = materialize(
        results.withColumns({name: round_half_up(name, 2) for name in mean_cols})
    )
    ranked = with_descending_ranks(
        rounded, "rendement_moy", rang=[], rang_site=["site_id"]
    )
    return ranked.select(
        *PERFORMANCE_KEY,
        "rang",
        "rang_site",
        *mean_cols,
        "nb_alertes_hydrique",
        "nb_alertes_thermique",
    )


def compute_farm_kpis(cycles: DataFrame) -> DataFrame:
    """Compute KPIs per farm, weighting each combination of plot, crop and year equally."""
    results = cycles.groupBy(*PERFORMANCE_KEY).agg(
        *_yield_and_margin_aggs(), *_alert_count_aggs()
    )
    return results.groupBy("site_id").agg(
        round_half_up(F.avg("rendement_moy"), 3).alias("rendement_global_moy"),
        round_half_up(F.avg("marge_moy"), 0).alias("marge_global_moy"),
        F.count_distinct("parcelle_id").alias("nb_parcelles"),
        F.sum(F.col("nb_alertes_hydrique") + F.col("nb_alertes_thermique")).alias(
            "nb_alertes_total"
        ),
    )


def compute_network_kpis(cycles: DataFrame) -> DataFrame:
    """Compute a single row of network-wide KPIs, weighting each cycle equally."""
    return cycles.agg(
        F.count("*").alias("nb_cycles"),
        F.count_distinct("culture").alias("nb_cultures"),
        F.avg("rendement_t_ha").alias("rendement_moy"),
        (F.avg("marge_nette_fcfa_ha") / 1000).alias("marge_moy_k"),
        *_alert_count_aggs(),
        exact_sum_or_zero("production_totale_t", 2).alias("production_totale_t"),
    )


def rank_crops_by_yield(cycles: DataFrame) -> DataFrame:
    """Rank crops by mean yield in ascending order."""
    crop_yields = _group_by_non_null_keys(cycles, "culture").agg(
        _cycle_count(), exact_mean("rendement_t_ha").alias("rendement_moy")
    )
    ranked = with_row_number(
        crop_yields, [F.asc_nulls_last("rendement_moy"), "culture"]
    )
    return ranked.select(
        "culture", F.col("rang").cast("int"), "nb_cycles", "rendement_moy"
    )


def summarize_by_season(cycles: DataFrame) -> DataFrame:
    """Compute mean yield and margin per year and season, with a period label for charts."""
    label = F.concat_ws(" — ", "annee", "saison").alias("periode")
    return _group_by_non_null_keys(cycles, "annee", "saison").agg(
        label, _cycle_count(), *_yield_and_margin_aggs()
    )


def summarize_plot_fertility(cycles: DataFrame, fertility_df: DataFrame) -> DataFrame:
    """Count cycles per plot and join the fertility index from ``fertility_df`` (scored plots or enriched cycles)."""
    plot_fertility = fertility_df.select(
        "parcelle_id", "indice_fertilite_sol"
    ).distinct()
    return (
        _group_by_non_null_keys(cycles, "parcelle_id")
        .agg(_cycle_count())
        .join(plot_fertility, "parcelle_id", "left")
    )


def summarize_crop_financials(cycles: DataFrame) -> DataFrame:
    """Compute mean revenue, input cost and margin per hectare for each crop, in thousands of francs."""
    return _group_by_non_null_keys(cycles, "culture").agg(
        (F.avg("revenu_brut_fcfa_ha") / 1000).alias("revenu_moy_k"),
        (F.avg("cout_intrants_fcfa_ha") / 1000).alias("cout_moy_k"),
        (F.avg("marge_nette_fcfa_ha") / 1000).alias("marge_moy_k"),
    )


def summarize_profitability(cycles: DataFrame) -> DataFrame:
    """Compute total tonnes and mean yield, revenue, cost and margin per crop, year and season, to 0 decimals."""
    metrics = {
        "rendement_moy": exact_mean("rendement_t_ha"),
        "production_totale": exact_sum_or_zero("production_totale_t", 2),
        "revenu_brut": F.avg("revenu_brut_fcfa_ha"),
        "cout_intrants": F.avg("cout_intrants_fcfa_ha"),
        "marge_nette": F.avg("marge_nette_fcfa_ha"),
    }
    grouped = _group_by_non_null_keys(cycles, "culture", "annee", "saison")
    return grouped.agg(
        *(round_half_up(metric, 0).alias(name) for name, metric in metrics.items())
    )


def compute_performance_distribution(
    cycles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count and proportion of each crop's cycles at each performance level."""
    classified = cycles.withColumn(
        "niveau_performance", performance_level("rendement_t_ha", rules)
    )
    counts = _group_by_non_null_keys(classified, "culture", "niveau_performance").agg(
        _cycle_count()
    )
    return counts.withColumn(
        "proportion",
        F.col("nb_cycles") / F.sum("nb_cycles").over(Window.partitionBy("culture")),
    )


def compute_alert_impact(cycles: DataFrame) -> DataFrame:
    """Compute mean yield and margin per crop and alert combination, plus the yield ratio to the no-alert baseline."""
    aggregated = _group_by_non_null_keys(cycles, "culture", WATER_FLAG, HEAT_FLAG).agg(
        _cycle_count(), *_yield_and_margin_aggs()
    )
    no_alert_yield = F.when(
        F.col(WATER_FLAG) + F.col(HEAT_FLAG) == 0, F.col("rendement_moy")
    )
    baseline = F.max(no_alert_yield).over(Window.partitionBy("culture"))
    return aggregated.withColumn(
        "rapport_rendement", F.try_divide("rendement_moy", baseline)
    )


def _group_by_non_null_keys(cycles: DataFrame, *keys: str) -> GroupedData:
    """Group cycles by ``keys``, dropping rows where any key is null."""
    return cycles.where(all_not_null(keys)).groupBy(*keys)


def _cycle_count() -> Column:
    return F.count("*").alias("nb_cycles")


def _yield_and_margin_aggs() -> list[Column]:
    return [
        exact_mean("rendement_t_ha").alias("rendement_moy"),
        exact_mean("marge_nette_fcfa_ha", 0).alias("marge_moy"),
    ]


def _alert_count_aggs() -> list[Column]:
    return [
        F.count_if(F.col(WATER_FLAG) == 1).alias("nb_alertes_hydrique"),
        F.count_if(F.col(HEAT_FLAG) == 1).alias("nb_alertes_thermique"),
    ]
