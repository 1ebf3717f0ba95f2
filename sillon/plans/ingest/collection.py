"""The collection job, which writes the four raw datasets as CSV, and a report on inferred CSV column types."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import (
    run_concurrently,
    new_checkpoint_path,
    repartition_if_small,
    union_all,
)
from sillon.operators.keyed import all_not_null
from sillon.operators.weather import add_daily_features
from sillon.schemas import INGESTED_WEATHER
from sillon.sources import files
from sillon.sources.csv_files import (
    profile_column_types,
    read_csv,
    read_csv_inferred,
    write_csv,
)
from sillon.sources.raw import RawInputs
from sillon.sources.weather_responses import parse_responses, response_days

# Maps each raw dataset to the column summed as a control total, used to verify that a copy is complete.
CONTROL_COLUMNS = {
    "meteo": "precipitation_mm",
    "parcelles": "superficie_ha",
    "production": "rendement_t_ha",
    "marche": "prix_fcfa_kg",
}


def raw_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write downloaded weather, plots, cycles and prices as CSV; return the written files' counts and control totals.

    The output directory can be used as the input directory of the enrichment job.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "collection")
    if files.is_same_path(spark, data_dir, output_dir):
        raise ValueError(
            "the collection job would replace its own inputs; choose another output folder"
        )
    raw = RawInputs(spark, data_dir)
    weather = add_daily_features(
        response_days(parse_responses(repartition_if_small(raw.responses())))
    )
    datasets = {
        "meteo": weather.select(*INGESTED_WEATHER.names),
        "parcelles": raw.plots(),
        "production": raw.cycles(),
        "marche": raw.quotes(),
    }

    def write_and_audit(name: str) -> DataFrame:
        path = f"{output_dir}/{name}.csv"
        write_csv(datasets[name], path)
        return _compute_control_totals(
            name, read_csv(spark, path, datasets[name].schema)
        )

    return union_all(
        run_concurrently(spark, *(partial(write_and_audit, name) for name in datasets))
    )


def infer_csv_types(
    spark: SparkSession, csv_dir: str, names: Sequence[str] = tuple(CONTROL_COLUMNS)
) -> DataFrame:
    """Read CSV datasets with schema inference and report each column's type and value count."""

    def profile_dataset(name: str) -> DataFrame:
        return profile_column_types(
            read_csv_inferred(spark, f"{csv_dir}/{name}.csv")
        ).select(F.lit(name).alias("jeu"), "*")

    return union_all(
        run_concurrently(spark, *(partial(profile_dataset, name) for name in names))
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    crop_count = (
        F.count_distinct("culture")
        if "culture" in df.columns
        else F.lit(None).cast("bigint")
    )
    return df.agg(
        F.lit(name).alias("jeu"),
        F.count("*").alias("nb_lignes"),
        F.count_if(~all_not_null(df.columns)).alias("nb_incompletes"),
        crop_count.alias("nb_cultures"),
        F.sum(CONTROL_COLUMNS[name]).alias("total_controle"),
    )
