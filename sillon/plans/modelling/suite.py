"""The training job, which fits all four models on one enriched dataset, and the full analysis built on it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import (
    run_concurrently,
    materialize,
    new_checkpoint_path,
    releases_scratch,
    count_rows_per_frame,
    create_local_dataframe,
    union_all,
)
from sillon.models import anomalies, prices, yields
from sillon.models.segments import (
    Segmentation,
    compare_segment_counts,
    summarise_segments,
)
from sillon.models.yield_diagnostics import errors_by_prediction, residual_bins
from sillon.models.yields import DEFAULT_SETTINGS, ForestSettings
from sillon.operators import alerts, performance, profiling
from sillon.plans.inputs import FarmData
from sillon.plans.modelling.anomalies import ANOMALIES, ANOMALY_SUMMARY, store_anomalies
from sillon.plans.modelling.prices import FORECASTS, store_crop_forecasts
from sillon.plans.modelling.segments import SEGMENT_MODEL, SEGMENTS, train_segmentation
from sillon.plans.modelling.yields import (
    IMPORTANCES,
    PREDICTIONS,
    TrainingData,
    train_yield_model,
)
from sillon.plans.reports.statistics import CORRELATED_COLUMNS, YIELD
from sillon.sources import files
from sillon.sources.stored import read_stored, store

CROSS_VALIDATION = "validation_croisee"
HEADLINES = "chiffres_cles"
RESULT_TABLES = (
    IMPORTANCES,
    PREDICTIONS,
    CROSS_VALIDATION,
    SEGMENTS,
    FORECASTS,
    ANOMALIES,
    ANOMALY_SUMMARY,
)


def train_models(
    enriched: DataFrame,
    quotes: DataFrame,
    model_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the four models concurrently on materialized enriched cycles, overwrite results and return key metrics."""
    spark = enriched.sparkSession
    training_data = TrainingData(enriched, settings)
    run_concurrently(
        spark,
        lambda: train_yield_model(training_data, model_dir),
        lambda: store(
            yields.cross_validate(training_data.rows, settings),
            f"{model_dir}/{CROSS_VALIDATION}",
        ),
        lambda: train_segmentation(enriched, model_dir),
        lambda: store_crop_forecasts(quotes, model_dir),
        lambda: store_anomalies(enriched, model_dir),
        at_once=yields.max_concurrent_fits(spark),
    )
    return store(
        compute_key_metrics(load_results(spark, model_dir)), f"{model_dir}/{HEADLINES}"
    )


def load_results(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """Load the committed result tables in ``model_dir``, keyed by name."""
    paths = {name: f"{model_dir}/{name}" for name in RESULT_TABLES}
    return {
        name: read_stored(spark, path)
        for name, path in paths.items()
        if files.is_committed(spark, path)
    }


def compute_key_metrics(results: dict[str, DataFrame]) -> DataFrame:
    """Compute each model's key metrics from its stored results, with the underlying row counts."""
    row_count = F.count("*").alias("nb_lignes")
    holdout_metrics = yields.compute_rounded_metrics(
        results[PREDICTIONS]
    ).withColumnRenamed("nb_total", "nb_lignes")
    mean_r2 = F.round(F.avg("r2"), 3).alias("r2_cv")
    summaries = [
        ("rendement", holdout_metrics.select("nb_lignes", "mae", "rmse", "r2")),
        (
            "rendement",
            results[CROSS_VALIDATION].agg(
                F.sum("nb_cycles").alias("nb_lignes"), mean_r2
            ),
        ),
        (
            "segments",
            results[SEGMENTS].agg(
                row_count, F.count_distinct("segment").alias("nb_segments")
            ),
        ),
        (
            "prix",
            results[FORECASTS].agg(
                row_count, F.count_distinct("culture").alias("nb_cultures")
            ),
        ),
        (
            "anomalies",
            results[ANOMALIES].agg(
                row_count, F.count_if(F.col("anomalie") == 1).alias("nb_anomalies")
            ),
        ),
    ]
    return union_all(
        summary.unpivot("nb_lignes", None, "mesure", "valeur").select(
            F.lit(model).alias("modele"),
            "mesure",
            "nb_lignes",
            F.col("valeur").cast("double"),
        )
        for model, summary in summaries
    )


@releases_scratch
def model_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enrich the raw data once, fit and store all four models, and return their key metrics."""
    data = FarmData(spark, data_dir)
    model_dir = output_dir or new_checkpoint_path(spark, "models")
    return train_models(
        materialize(data.enriched()), data.quotes(), model_dir, settings
    )


@releases_scratch
def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Profile the enriched data, fit and evaluate all models, and store every table and the returned summary.

    The summary has one row per ``section`` and ``mesure``: the models' key metrics, then each table's row count.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "analysis")
    data = FarmData(spark, data_dir)
    model_dir = f"{output_dir}/models"
    enriched = materialize(data.enriched())
    key_metrics = train_models(enriched, data.quotes(), model_dir, settings)
    builders = _get_profile_builders(enriched) | _get_diagnostic_builders(
        data.quotes(), model_dir
    )

    def write_table(name: str) -> DataFrame:
        return store(builders[name](), f"{output_dir}/tables/{name}")

    tables = dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(write_table, name) for name in builders)),
        )
    )
    row_counts = [
        ("tables", name, count)
        for name, count in count_rows_per_frame(
            tables | load_results(spark, model_dir)
        ).items()
    ]
    summary_dfs = [
        key_metrics.select(F.col("modele").alias("section"), "mesure", "valeur"),
        _weighted_mean(
            tables["segment_silhouette"], "segments", "silhouette", "nb_parcelles"
        ),
        _weighted_mean(
            tables["forecast_mape"], "prix", "mape_pct", "nb_semaines_notees"
        ),
        create_local_dataframe(
            spark, row_counts, "section string, mesure string, valeur double"
        ),
    ]
    return store(union_all(summary_dfs), f"{output_dir}/summary")


def _get_profile_builders(enriched: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "null_profile": lambda: profiling.missing_values(enriched),
        "describe_numeric": lambda: profiling.describe(
            enriched, profiling.measure_columns(enriched)
        ),
        "correlation_matrix": lambda: profiling.correlation_table(
            enriched, CORRELATED_COLUMNS
        ),
        "top_correlations": lambda: profiling.strongest_correlations(
            enriched, YIELD, CORRELATED_COLUMNS, 8
        ),
        "yield_by_crop": lambda: performance.rank_crops_by_yield(enriched),
        "yield_box_by_crop": lambda: profiling.box_statistics(
            enriched, ["culture"], YIELD
        ),
        "season_performance": lambda: performance.summarize_by_season(enriched),
        "alert_mix": lambda: alerts.compute_alert_shares(enriched),
        "alerts_by_plot": lambda: alerts.count_alerts_by_plot(enriched),
    }


def _get_diagnostic_builders(
    quotes: DataFrame, model_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    spark = quotes.sparkSession
    results = load_results(spark, model_dir)
    split_df = results[PREDICTIONS].withColumnRenamed("rendement_reel", YIELD)
    plots = results[SEGMENTS].drop("segment", "segment_label")
    fitted_prices = materialize(
        prices.fitted_weeks(
            prices.weekly_prices(quotes, prices.PER_CROP), prices.PER_CROP
        )
    )
    return {
        "train_test_summary": lambda: yields.summarize_split(split_df),
        "yield_model_metrics": lambda: yields.compute_rounded_metrics(
            results[PREDICTIONS]
        ),
        "residual_histogram": lambda: residual_bins(results[PREDICTIONS]),
        "residuals_by_prediction": lambda: errors_by_prediction(results[PREDICTIONS]),
        "segment_count_sweep": lambda: compare_segment_counts(plots),
        "segment_silhouette": lambda: Segmentation.load(
            spark, f"{model_dir}/{SEGMENT_MODEL}"
        ).silhouettes(plots),
        "segment_summary": lambda: summarise_segments(results[SEGMENTS]),
        "forecast_components": lambda: fitted_prices,
        "forecast_mape": lambda: prices.in_sample_error(fitted_prices, prices.PER_CROP),
        "anomaly_listing": lambda: anomalies.list_anomalies(results[ANOMALIES]),
        "anomaly_histogram": lambda: anomalies.score_histogram(results[ANOMALIES]),
    }


def _weighted_mean(
    df: DataFrame, section: str, metric_col: str, weight_col: str
) -> DataFrame:
    mean = F.try_divide(F.sum(F.col(metric_col) * F.col(weight_col)), F.sum(weight_col))
    return df.agg(
        F.lit(section).alias("section"),
        F.lit(metric_col).alias("mesure"),
        mean.alias("valeur"),
    )
