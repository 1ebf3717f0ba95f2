"""Training, evaluation and scoring jobs for the yield model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import (
    run_concurrently,
    materialize,
    new_checkpoint_path,
    releases_scratch,
    repartition_if_small,
)
from sillon.functions.dates import utc_timestamp_literal
from sillon.models import yields
from sillon.models.yield_diagnostics import (
    errors_by_prediction,
    residual_bins,
    response_curves,
)
from sillon.models.yields import DEFAULT_SETTINGS, ForestSettings, YieldModel
from sillon.operators import scenarios
from sillon.plans.inputs import FarmData
from sillon.sources.stored import read_stored, store

log = logging.getLogger(__name__)

YIELD_MODEL = "modele_rendement"
IMPORTANCES = "importances"
PREDICTIONS = "predictions"


class TrainingData:
    """Crop codes and train/test feature rows, built once from the enriched cycles and reused across fits."""

    def __init__(
        self, enriched_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> None:
        required_columns = (
            "cycle_id",
            "culture",
            "date_semis",
            "date_recolte",
            yields.LABEL,
            *yields.FEATURES,
        )
        cycles_df = materialize(
            enriched_df.select(
                *(name for name in enriched_df.columns if name in required_columns)
            )
        )
        self.settings = settings
        self.crop_codes = materialize(yields.build_crop_codes(cycles_df))
        self.rows = yields.with_train_test_split(
            yields.build_feature_rows(cycles_df, self.crop_codes), settings
        )

    def fit(self) -> YieldModel:
        """Fit the model on the training set only."""
        return YieldModel(
            yields.fit_forest(self._side("train"), self.settings), self.crop_codes
        )

    def predictions(self, model: YieldModel) -> DataFrame:
        """Return the split and actual yield of every row, plus the prediction and residual for test rows."""
        actual_yield = F.col(yields.LABEL).alias("rendement_reel")
        train_df = self._side("train").select(
            "cycle_id", "culture", "jeu", actual_yield
        )
        test_df = yields.compute_residuals(model.forest, self._side("test")).withColumn(
            "jeu", F.lit("test")
        )
        return train_df.unionByName(test_df, allowMissingColumns=True)

    def _side(self, split_name: str) -> DataFrame:
        return self.rows.where(F.col("jeu") == split_name)


def train_yield_model(training_data: TrainingData, model_dir: str) -> DataFrame:
    """Fit and save the model, then write the reloaded model's feature importances and predictions."""
    spark = training_data.rows.sparkSession
    model = training_data.fit()
    model.save(f"{model_dir}/{YIELD_MODEL}")
    if model.forest is not None:
        model = YieldModel.load(spark, f"{model_dir}/{YIELD_MODEL}")
    predictions_df, _ = run_concurrently(
        spark,
        lambda: store(training_data.predictions(model), f"{model_dir}/{PREDICTIONS}"),
        lambda: store(model.importances(), f"{model_dir}/{IMPORTANCES}"),
    )
    metrics = yields.compute_rounded_metrics(predictions_df).first()
    log.info("yield model on %d held-out cycles: MAE %s, RMSE %s, R² %s", *metrics[1:5])
    return predictions_df


def score_scenarios(
    requests_df: DataFrame,
    model_dir: str,
    output_dir: str,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Score requests with the saved model, write the full and rejected outputs, and return the accepted rows."""
    model = YieldModel.load(requests_df.sparkSession, f"{model_dir}/{YIELD_MODEL}")
    scored_df = model.answer(repartition_if_small(requests_df)).withColumn(
        "calcule_le", utc_timestamp_literal(scored_at)
    )
    stored_df = store(scored_df, f"{output_dir}/scenarios_calcules")
    rejected_df = stored_df.where(~F.col("accepte")).select(
        "scenario_id", "culture", "motifs"
    )
    store(rejected_df, f"{output_dir}/scenarios_rejetes")
    result_columns = (
        "rendement_predit_t_ha",
        "indice_fertilite_sol",
        "score_risque_climatique",
        "niveau_performance",
    )
    return stored_df.where("accepte").select(
        "scenario_id", "culture", *result_columns, "calcule_le"
    )


def crop_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crop names that the yield model accepts, with their codes."""
    return yields.build_crop_codes(FarmData(spark, data_dir).cycles_with())


def yield_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yield model's dataset: complete cycles with sixteen features and the yield label."""
    return yields.build_feature_rows(
        _load_model_cycles(spark, data_dir), crop_codes(spark, data_dir)
    )


def train_test_summary(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomly split the cycles into training and test sets and compare their sizes and yields."""
    return yields.summarize_split(
        yields.with_train_test_split(yield_features(spark, data_dir), settings)
    )


@releases_scratch
def yield_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save the yield model, then score the test set."""
    training_data = TrainingData(_load_model_cycles(spark, data_dir), settings)
    return train_yield_model(
        training_data, output_dir or new_checkpoint_path(spark, "models")
    )


def yield_model_metrics(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the accuracy and calibration of the yield model on the test set."""
    training_data = TrainingData(_load_model_cycles(spark, data_dir), settings)
    return yields.compute_rounded_metrics(
        training_data.predictions(training_data.fit())
    )


@releases_scratch
def yield_cross_validation(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate the yield model."""
    return yields.cross_validate(materialize(yield_features(spark, data_dir)), settings)


@releases_scratch
def yield_feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the features of the yield model by importance."""
    return (
        TrainingData(_load_model_cycles(spark, data_dir), settings).fit().importances()
    )


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to prediction requests, validate their ranges and crops, and report rejection reasons."""
    data = FarmData(spark, data_dir)
    validated_df = scenarios.validate(
        data.scenarios(), data.cycles().select("culture").distinct()
    )
    return validated_df.select(
        "scenario_id", "culture", *scenarios.FIELDS, "accepte", "motifs"
    )


def scenario_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the yield of every valid what-if request using the model saved in ``model_dir``."""
    requests_df = FarmData(spark, data_dir).scenarios()
    return score_scenarios(
        requests_df, model_dir, output_dir or new_checkpoint_path(spark, "scenarios")
    )


def yield_response_curves(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Score all observed cycles with the saved model while varying fertiliser, irrigation, soil pH or nitrogen."""
    model = YieldModel.load(spark, f"{model_dir}/{YIELD_MODEL}")
    features_df = materialize(
        yields.build_feature_rows(_load_model_cycles(spark, data_dir), model.crop_codes)
    )
    return response_curves(model.forest, repartition_if_small(features_df))


def residual_histogram(
    spark: SparkSession, model_dir: str, bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of the test residuals saved during training."""
    return residual_bins(read_stored(spark, f"{model_dir}/{PREDICTIONS}"), bins)


def residuals_by_prediction(
    spark: SparkSession, model_dir: str, bins: int = 20
) -> DataFrame:
    """Compute the bias and error of the test predictions saved during training, binned by predicted yield."""
    return errors_by_prediction(read_stored(spark, f"{model_dir}/{PREDICTIONS}"), bins)


def _load_model_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FarmData(spark, data_dir).cycles_with(weather=True, plot=True)
