"""Random forest yield model trained on soil, weather and farming practice features, with evaluation utilities."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.errors import MissingDataError
from sillon.execution import run_concurrently, create_local_dataframe
from sillon.functions import agronomy
from sillon.functions.numeric import (
    deterministic_uniform,
    round_half_up,
    sample_stddev,
    has_variation,
)
from sillon.models import SEED
from sillon.models.forest import RegressionForest, grow_forest
from sillon.operators.keyed import all_not_null, attach
from sillon.operators.ordering import with_row_number
from sillon.operators.scenarios import validate
from sillon.rules import DEFAULT_RULES, Rules
from sillon.schemas import INT, SOIL_TEST_COLUMNS, STRING, build_schema
from sillon.sources.ledger import CommitLog
from sillon.sources.stored import read_stored, store

log = logging.getLogger(__name__)

LABEL = "rendement_t_ha"

# Input features per cycle: two indices, weather, farming practices, soil tests and the encoded crop.
FEATURES = (
    "indice_fertilite_sol",
    "score_risque_climatique",
    "meteo_temp_moy_cycle",
    "meteo_pluie_totale_mm",
    "meteo_bilan_hydrique",
    "meteo_jours_stress",
    "meteo_ensoleillement_moy_h",
    "duree_cycle_jours",
    "engrais_kg_ha",
    "eau_irrigation_m3_ha",
    *SOIL_TEST_COLUMNS,
    "culture_enc",
)

# Maps scenario weather columns to the corresponding feature columns.
SCENARIO_WEATHER = {
    "temp_moy_cycle": "meteo_temp_moy_cycle",
    "pluie_totale_mm": "meteo_pluie_totale_mm",
    "bilan_hydrique": "meteo_bilan_hydrique",
    "jours_stress": "meteo_jours_stress",
    "ensoleillement_h": "meteo_ensoleillement_moy_h",
}

# Labels are rounded to whole kilograms so that sums are exact and ties between splits break deterministically.
_KG_PER_TONNE = 1000
# Sums stay on the executors; the driver holds only the splits, a few megabytes for the default forest.
_HEAP_BYTES_PER_FIT = 2**27


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and evaluation settings."""

    trees: int = 200
    max_depth: int = 8
    min_rows_per_leaf: int = 2
    test_share: float = 0.25
    folds: int = 5
    seed: int = SEED


DEFAULT_SETTINGS = ForestSettings()

# None when there is no training data (e.g. a farm before its first harvest), in which case predictions are null.
Forest = RegressionForest | None


@dataclass(frozen=True)
class YieldModel:
    """A fitted forest and the crop encoding used to train it."""

    forest: Forest
    crop_codes: DataFrame

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model is saved at ``path``."""
        return CommitLog(spark, f"{path}/ledger").last().get("saved", False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``."""
        if not cls.is_saved(spark, path):
            raise MissingDataError(
                f"no yield model is saved at {path}; run the training job first"
            )
        crop_codes = read_stored(
            spark, f"{path}/crop_codes", build_schema(culture=STRING, culture_enc=INT)
        )
        return cls(RegressionForest.load(spark, f"{path}/trees"), crop_codes)

    def save(self, path: str) -> None:
        """Overwrite the saved model.

        An interrupted save leaves no loadable model, so a forest is never paired with another run's crop codes.
        """
        commit_log = CommitLog(self.crop_codes.sparkSession, f"{path}/ledger")
        commit_log.append(saved=False)
        if self.forest is not None:
            self.forest.save(self.crop_codes.sparkSession, f"{path}/trees")
            store(self.crop_codes, f"{path}/crop_codes")
            commit_log.append(saved=True)

    def importances(self) -> DataFrame:
        """Return each feature's importance (its share of the squared error reduction), rank and tier."""
        scores = dict.fromkeys(FEATURES, 0.0)
        if self.forest is not None:
            scores.update(zip(FEATURES, self.forest.importances()))
        mean = sum(scores.values()) / len(scores)
        rows = [
            (name, scores[name], rank, _importance_tier(scores[name]), mean)
            for rank, name in enumerate(
                sorted(scores, key=lambda name: (-scores[name], name)), start=1
            )
        ]
        schema = "feature string, importance double, rang int, niveau string, importance_moy double"
        return create_local_dataframe(self.crop_codes.sparkSession, rows, schema)

    def answer(self, scenarios: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return a prediction or the rejection reasons for each what-if scenario. Supports streaming input."""
        is_accepted = F.col("accepte")
        risk = agronomy.climate_risk(
            "jours_stress", "duree_cycle_jours", "bilan_hydrique", rules
        )
        indices = {
            "indice_fertilite_sol": agronomy.soil_fertility(),
            "score_risque_climatique": risk,
        }
        requests = (
            validate(scenarios, self.crop_codes)
            .withColumns(indices)
            .withColumnsRenamed(SCENARIO_WEATHER)
        )
        results = predict(self.forest, requests).select(
            "scenario_id",
            "culture",
            "accepte",
            "motifs",
            *(F.when(is_accepted, F.col(name)).alias(name) for name in indices),
            F.when(is_accepted, round_half_up("prediction", 3)).alias(
                "rendement_predit_t_ha"
            ),
        )
        return results.withColumn(
            "niveau_performance",
            agronomy.performance_level("rendement_predit_t_ha", rules),
        )


def build_crop_codes(cycles: DataFrame) -> DataFrame:
    """Map each distinct crop name to a zero-based index, ``culture_enc``, in code point order.

    Crop names are free text, so the mapping is a DataFrame rather than an in-memory list as with ``StringIndexer``.
    """
    crops = cycles.select("culture").where(F.isnotnull("culture")).distinct()
    return with_row_number(crops, ["culture"]).select(
        "culture", (F.col("rang") - 1).cast("int").alias("culture_enc")
    )


def build_feature_rows(enriched: DataFrame, crop_codes: DataFrame) -> DataFrame:
    """Return the label and all sixteen features for each cycle, dropping rows where any of them is null."""
    encoded = attach(enriched, crop_codes, ["culture"]).withColumn(
        "duree_cycle_jours", agronomy.cycle_duration()
    )
    return encoded.where(all_not_null([LABEL, *FEATURES])).select(
        "cycle_id", "culture", LABEL, *FEATURES
    )


def with_train_test_split(
    features: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``jeu`` ('train' or 'test'), assigned deterministically from the cycle id."""
    is_test = (
        deterministic_uniform(settings.seed, "cycle_id", F.lit("split"))
        < settings.test_share
    )
    return features.withColumn("jeu", F.when(is_test, "test").otherwise("train"))


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return the row count, mean yield and yield standard deviation of the train and test sets, even if empty."""

    def summarize_subset(subset: str) -> Column:
        yields = F.when(F.col("jeu") == subset, F.col(LABEL))
        return F.struct(
            F.lit(subset).alias("jeu"),
            F.count("*").alias("nb_total"),
            F.count(yields).alias("nb_cycles"),
            F.avg(yields).alias("rendement_moy"),
            sample_stddev(yields).alias("rendement_std"),
        )

    return split_df.agg(
        F.array(summarize_subset("train"), summarize_subset("test")).alias("sides")
    ).select(F.inline("sides"))


def fit_forest(
    features: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> Forest:
    """Fit the forest on all input rows. The result is independent of row order and partitioning."""
    label_kg = F.rint(F.col(LABEL) * _KG_PER_TONNE).alias("label")
    random_draw = deterministic_uniform(
        settings.seed, "cycle_id", F.lit("forest"), *FEATURES
    ).alias("draw")
    training_df = features.select(random_draw, label_kg, *FEATURES)
    hyperparams = settings.trees, settings.max_depth, settings.min_rows_per_leaf
    forest = grow_forest(training_df, FEATURES, *hyperparams, settings.seed)
    if forest is None:
        log.warning("no cycle has a yield and all features to train the yield model on")
    return forest


def max_concurrent_fits(spark: SparkSession) -> int:
    """Return how many forests the driver heap can train concurrently.

    Forest size depends on the settings, not on the data volume.
    """
    return max(
        spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // _HEAP_BYTES_PER_FIT, 1
    )


def predict(forest: Forest, features: DataFrame) -> DataFrame:
    """Add ``prediction``, the unrounded yield in tonnes per hectare."""
    if forest is None:
        return features.withColumn("prediction", F.lit(None).cast("double"))
    return features.withColumn(
        "prediction", forest.prediction(FEATURES) / _KG_PER_TONNE
    )


def predict_variants(
    forest: Forest, features: DataFrame, variants: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row by variant (a set of feature overrides), adding zero-based ``variant`` and ``prediction``."""
    predictions_kg = F.array_repeat(F.lit(None).cast("double"), len(variants))
    if forest is not None:
        predictions_kg = forest.variant_predictions(FEATURES, variants)
    exploded = features.select(
        "*", F.posexplode(predictions_kg).alias("variant", "prediction")
    )
    return exploded.withColumn("prediction", F.col("prediction") / _KG_PER_TONNE)


def compute_residuals(forest: Forest, features: DataFrame) -> DataFrame:
    """Return each cycle's actual yield, predicted yield (rounded to 2 decimal places) and residual."""
    predictions = predict(forest, features).select(
        "cycle_id",
        "culture",
        F.col(LABEL).alias("rendement_reel"),
        round_half_up("prediction", 2).alias("rendement_predit"),
    )
    return predictions.withColumn(
        "residu", F.col("rendement_reel") - F.col("rendement_predit")
    )


def compute_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with unrounded error metrics and the regression line of predicted on actual yield.

    Rows without a prediction count only towards ``nb_total``.
    """
    predicted = F.col("rendement_predit")
    error = F.col("residu")
    actual = F.when(predicted.isNotNull(), F.col("rendement_reel"))
    return predictions.agg(
        F.count("*").alias("nb_total"),
        F.count(predicted).alias("nb_test"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.when(
            has_variation(actual), 1 - F.avg(error * error) / F.var_pop(actual)
        ).alias("r2"),
        F.when(has_variation(actual), F.regr_slope(predicted, actual)).alias("pente"),
        F.when(has_variation(actual), F.regr_intercept(predicted, actual)).alias(
            "ordonnee"
        ),
        F.least(F.min(actual), F.min(predicted)).alias("valeur_min"),
        F.greatest(F.max(actual), F.max(predicted)).alias("valeur_max"),
    )


def compute_rounded_metrics(predictions: DataFrame) -> DataFrame:
    """Return :func:`compute_metrics` with MAE, RMSE and R-squared rounded to 3 decimal places."""
    return compute_metrics(predictions).withColumns(
        {name: round_half_up(name, 3) for name in ("mae", "rmse", "r2")}
    )


def cross_validate(
    features: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run k-fold cross-validation and return R-squared and MAE per fold, with summary statistics across folds."""
    spark = features.sparkSession
    fold = (
        F.floor(
            deterministic_uniform(settings.seed, "cycle_id", F.lit("fold"))
            * settings.folds
        )
        + 1
    )

    def evaluate_fold(fold_id: int) -> tuple:
        forest = fit_forest(features.where(fold != fold_id), settings)
        metrics = compute_metrics(
            compute_residuals(forest, features.where(fold == fold_id))
        ).first()
        return fold_id, metrics.nb_test, metrics.r2, metrics.mae

    evaluations = [
        partial(evaluate_fold, fold_id) for fold_id in range(1, settings.folds + 1)
    ]
    rows = run_concurrently(spark, *evaluations, at_once=max_concurrent_fits(spark))
    fold_metrics = create_local_dataframe(
        spark, rows, "pli int, nb_cycles bigint, r2 double, mae double"
    )
    aggregates = {
        "r2_moy": F.avg("r2"),
        "r2_std": F.stddev_pop("r2"),
        "r2_min": F.min("r2"),
        "r2_max": F.max("r2"),
        "mae_moy": F.avg("mae"),
        "mae_std": F.stddev_pop("mae"),
    }
    summary = fold_metrics.agg(
        F.collect_list(F.struct("*")).alias("folds"),
        F.sum("nb_cycles").alias("nb_total"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return summary.select("*", F.inline("folds")).select(
        "pli", "nb_total", "nb_cycles", "r2", "mae", *aggregates
    )


def _importance_tier(importance: float) -> str:
    if importance > 0.1:
        return "high"
    return "medium" if importance > 0.05 else "low"
