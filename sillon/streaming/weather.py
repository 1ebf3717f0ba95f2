"""Streaming jobs for weather API responses and daily readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.execution import cached
from sillon.functions.dates import week_start, year_month
from sillon.operators.weather import DAY_KEY, resample_to_weeks
from sillon.plans.refresh.merges import merge_downloads
from sillon.schemas import (
    BIGINT,
    DATE,
    DAY_FEATURES,
    INT,
    TIMESTAMP,
    WEATHER_MEASURES,
    WEEKLY_WEATHER,
    double_fields,
    build_schema,
)
from sillon.sources.partitioned import PartitionedTable
from sillon.streaming.arrivals import build_checkpointed_writer
from sillon.streaming.history import ReadingHistory

_WEEKLY_MEASURES = ("temp_max", "temp_min", "temp_moy", "precipitation_mm")


def open_downloads_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Open the table of the latest downloaded weather record for each site and day."""
    daily_schema = build_schema(
        site_id=BIGINT, jour=DATE, reponse_id=BIGINT, **double_fields(*WEATHER_MEASURES)
    )
    schema = build_schema(daily_schema, DAY_FEATURES, recu_le=TIMESTAMP)
    return PartitionedTable(
        spark, f"{folder}/meteo_telechargee", schema, DAY_KEY, year_month("jour")
    )


def open_weekly_weather_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Open the table of weather aggregates and day counts per site and week. Values are capped but not imputed."""
    schema = build_schema(WEEKLY_WEATHER, nb_jours=INT)
    merge_keys = ("site_id", "semaine_debut")
    return PartitionedTable(
        spark,
        f"{folder}/meteo_hebdo_courante",
        schema,
        merge_keys,
        year_month("semaine_debut"),
    )


def start_weather_ingest(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest download per site and day and quarantines invalid API responses."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_downloads(
            open_downloads_table(batch_df.sparkSession, folder),
            batch_df,
            f"{folder}/reponses_ecartees/lot={batch_id}",
        )

    return (
        build_checkpointed_writer(
            responses, f"{folder}/checkpoints/weather_ingest", every
        )
        .foreachBatch(process_batch)
        .start()
    )


def start_weekly_weather(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that recomputes the weeks affected by each batch, handling duplicate and late readings."""
    # Partition days by the month of their week's Monday, so a week never spans two partitions.
    partition_month = year_month(week_start("jour"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        history = ReadingHistory(
            spark, f"{folder}/releves_par_semaine", partition_month, _WEEKLY_MEASURES
        )
        with cached(
            batch_df.select("site_id", week_start("jour").alias("week")).distinct()
        ) as site_weeks_df:
            daily_df = history.days(
                history.append(batch_df), site_weeks_df, week=week_start("jour")
            )
            open_weekly_weather_table(spark, folder).merge(
                resample_to_weeks(daily_df, F.count("*").cast("int").alias("nb_jours"))
            )

    return (
        build_checkpointed_writer(
            readings, f"{folder}/checkpoints/weekly_weather", every
        )
        .foreachBatch(process_batch)
        .start()
    )
