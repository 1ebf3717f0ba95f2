"""Reports on water and heat alerts."""

from pyspark.sql import DataFrame, SparkSession

from sillon.operators import alerts
from sillon.operators.performance import compute_alert_impact
from sillon.plans.inputs import FarmData


def alerted_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cycles with a water or heat alert, along with the metrics that triggered it."""
    return alerts.filter_cycles_with_alerts(FarmData(spark, data_dir).flagged_cycles())


def alerted_plot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per farm and type, and list the affected plots."""
    return alerts.list_alerted_plots_by_farm(
        alerts.build_raised_alerts(FarmData(spark, data_dir).flagged_cycles())
    )


def alerted_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per farm, type and plot; a long-format ``alerted_plot_list`` that scales to any farm size."""
    return alerts.alerted_plots(
        alerts.build_raised_alerts(FarmData(spark, data_dir).flagged_cycles())
    )


def alerted_plots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct plots and farms affected per alert type, crop and year."""
    return alerts.summarize_alert_coverage(
        alerts.build_raised_alerts(FarmData(spark, data_dir).flagged_cycles())
    )


def alert_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cycles with a water alert, a heat alert or no alert."""
    return alerts.compute_alert_shares(FarmData(spark, data_dir).flagged_cycles())


def alerts_by_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water and heat alerts per plot."""
    return alerts.count_alerts_by_plot(FarmData(spark, data_dir).flagged_cycles())


def alert_yield_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crop's yield and margin between cycles with and without alerts."""
    return compute_alert_impact(
        FarmData(spark, data_dir).cycles_with(weather=True, economics=True)
    )


def cycle_alert_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which each cycle first crossed the water or heat threshold."""
    data = FarmData(spark, data_dir)
    return alerts.find_alert_onsets(data.cycles(), data.clean_weather())
