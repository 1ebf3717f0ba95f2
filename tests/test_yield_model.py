"""Test the yield model: holdout accuracy, reproducibility, persistence and downstream jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sillon.execution import materialize, create_local_dataframe
from sillon.functions.agronomy import soil_fertility
from sillon.models import yields
from sillon.plans.modelling import suite
from sillon.plans.modelling import yields as jobs
from sillon.sources.stored import read_stored
from tests.farms import write_tables
from tests.helpers import collect_by_key, collect_sorted


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, tmp_path_factory):
    """Train the full-size random forest on the sample tables and return the model directory."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    jobs.yield_model_training(spark, sample_dir, output_dir)
    return output_dir


def test_model_beats_crop_mean_baseline_on_test_set(spark, model_dir):
    predictions = read_stored(spark, f"{model_dir}/predictions").toPandas()
    train = predictions[predictions.jeu == "train"]
    test = predictions[predictions.jeu == "test"]
    crop_means = test.culture.map(
        train.groupby("culture").rendement_reel.mean()
    ).fillna(train.rendement_reel.mean())
    assert (
        test.residu.abs().mean() < 0.8 * (test.rendement_reel - crop_means).abs().mean()
    )
    assert test.rendement_predit.between(
        train.rendement_reel.min(), train.rendement_reel.max()
    ).all()
    assert train.rendement_predit.isna().all()


def test_crop_is_top_feature_and_missing_results_are_skipped(spark, model_dir):
    results = suite.load_results(spark, model_dir)
    assert set(results) == {"importances", "predictions"}
    importances = results["importances"].orderBy("rang").toPandas()
    assert (importances.feature[0], importances.niveau[0], importances.niveau[15]) == (
        "culture_enc",
        "high",
        "low",
    )
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.sum() == pytest.approx(1)
    )


def test_scenarios_are_scored_with_saved_model(spark, sample_dir, model_dir, tmp_path):
    scored = jobs.scenario_scoring(
        spark, sample_dir, model_dir, str(tmp_path)
    ).toPandas()
    validation = jobs.scenario_validation(spark, sample_dir).toPandas()
    assert sorted(scored.scenario_id) == sorted(
        validation.scenario_id[validation.accepte]
    )
    assert (
        read_stored(spark, f"{tmp_path}/scenarios_rejetes").count()
        == (~validation.accepte).sum()
    )
    assert not scored.isna().any().any()
    means = scored.groupby("culture").rendement_predit_t_ha.mean()
    assert means["Tomate"] > means["Manioc"] > means["Maïs"]


def test_model_reports_meet_thresholds_on_sample_data(spark, sample_dir):
    settings = yields.ForestSettings(trees=20)
    metrics = jobs.yield_model_metrics(spark, sample_dir, settings).first()
    assert metrics.r2 > 0.6 and metrics.pente > 0
    assert jobs.yield_cross_validation(spark, sample_dir, settings).first().r2_moy > 0.7
    assert (
        jobs.yield_feature_importance(spark, sample_dir, settings)
        .where("rang = 1")
        .first()
        .feature
        == "culture_enc"
    )


def test_residual_reports_bin_stored_test_predictions(spark, model_dir):
    predictions = read_stored(spark, f"{model_dir}/predictions").toPandas()
    test = predictions[predictions.jeu == "test"]
    histogram = jobs.residual_histogram(spark, model_dir).orderBy("classe").toPandas()
    assert histogram.nb_cycles.tolist() == np.histogram(test.residu, 20)[0].tolist()
    assert (set(histogram.nb_test), set(histogram.nb_total)) == (
        {len(test)},
        {len(predictions)},
    )

    bins = jobs.residuals_by_prediction(spark, model_dir).orderBy("classe").toPandas()
    residuals_by_bin = test.residu.groupby(
        np.digitize(test.rendement_predit, bins.borne_min) - 1
    )
    expected = residuals_by_bin.agg(
        [
            "mean",
            lambda residuals: residuals.abs().mean(),
            lambda residuals: np.sqrt((residuals**2).mean()),
        ]
    )
    np.testing.assert_allclose(
        bins[["residu_moy", "mae", "rmse"]], expected.reindex(range(20)), atol=1e-9
    )


def test_response_curves_match_predictions_with_one_feature_changed(
    spark, sample_dir, model_dir
):
    curves = collect_by_key(
        jobs.yield_response_curves(spark, sample_dir, model_dir),
        "culture",
        "levier",
        "valeur",
    )
    forest = yields.YieldModel.load(spark, f"{model_dir}/{jobs.YIELD_MODEL}").forest
    tomato_df = materialize(
        jobs.yield_features(spark, sample_dir).where("culture = 'Tomate'")
    )
    low_ph_df = tomato_df.withColumn("ph_sol", F.lit(5.0)).withColumn(
        "indice_fertilite_sol", soil_fertility()
    )
    baseline_mean, low_ph_mean = (
        yields.predict(forest, df).agg(F.avg("prediction")).first()[0]
        for df in (tomato_df, low_ph_df)
    )
    assert curves["Tomate", "ph_sol", 5][5:] == pytest.approx(
        (baseline_mean, low_ph_mean, low_ph_mean - baseline_mean), abs=1e-8
    )
    assert len(curves) == 20 * len({crop for crop, _, _ in curves})
    assert (
        curves["Tomate", "engrais_kg_ha", 250].gain_moy
        > curves["Tomate", "engrais_kg_ha", 50].gain_moy
    )


def test_regression_metrics_match_reference_formulas(spark):
    def collect_metrics(actual, predicted):
        rows = [(a, p, a - p) for a, p in zip(actual, predicted)] + [(99.0, None, None)]
        df = create_local_dataframe(
            spark, rows, "rendement_reel double, rendement_predit double, residu double"
        )
        return tuple(yields.compute_metrics(df).first())

    actual = np.array([1.0, 2, 4, 9])
    predicted = np.array([0.5, 2, 5, 7])
    squared_errors = (actual - predicted) ** 2
    coefficients = np.polyfit(actual, predicted, 1)
    expected = (
        5,
        4,
        0.875,
        np.sqrt(squared_errors.mean()),
        1 - squared_errors.mean() / actual.var(),
        *coefficients,
        0.5,
        9,
    )
    assert collect_metrics(actual, predicted) == pytest.approx(expected)
    assert collect_metrics([0.1] * 3, [1.0, 2, 3])[4:7] == (None, None, None)
    assert collect_metrics([], []) == (1, 0, *[None] * 7)


def test_model_suite_returns_empty_results_for_empty_input(spark, tmp_path):
    summary_df = suite.model_suite(
        spark, write_tables(tmp_path / "empty", {}), f"{tmp_path}/models"
    )
    assert (
        collect_sorted(summary_df, "nb_lignes", "valeur")
        == [(0, None)] * 4 + [(0, 0)] * 3
    )
