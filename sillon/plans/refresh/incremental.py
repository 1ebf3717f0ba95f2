"""Incremental refresh of the enriched cycles, equivalent to a full rebuild at a cost that scales with the new data.

Alongside the cycles, the job stores the deduplicated reading per site and day and each site's medians. A refresh reads
only the new readings. It recomputes weather aggregates only for cycles that are new, span a changed day, or span an
imputed day at a site whose medians changed. Cycles whose plot or annual price changed reuse their weather aggregates.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sillon.execution import Scratch, materialize, new_checkpoint_path, releases_scratch
from sillon.functions.dates import (
    plausible_year_or_zero,
    utc_timestamp_literal,
    year_month,
)
from sillon.operators import enrichment, weather
from sillon.operators.intervals import filter_cycles_covering_days
from sillon.operators.keyed import (
    CHANGE_COLUMN,
    all_not_null,
    mark_initial_load,
    get_changed_rows,
    filter_and_repartition_by_keys,
    filter_by_keys,
)
from sillon.schemas import (
    BIGINT,
    CYCLE_WEATHER,
    DECLARATION,
    ENRICHED_CYCLES,
    INT,
    PLOT_SOIL,
    STRING,
    WEATHER_DAYS,
    double_fields,
    build_schema,
)
from sillon.sources.ledger import CommitLog
from sillon.sources.partitioned import PartitionedTable
from sillon.sources.raw import RawInputs
from sillon.sources.stored import store_bucketed

log = logging.getLogger(__name__)

_CYCLE_AND_WEATHER_COLUMNS = (
    "cycle_id",
    "site_id",
    *DECLARATION.names,
    *CYCLE_WEATHER.names,
    "score_risque_climatique",
    "efficience_eau",
    "alerte_deficit_hydrique",
    "alerte_stress_thermique",
)
_LOOKUP_COLUMNS = ("superficie_ha", *PLOT_SOIL.names, "prix_moy_fcfa_kg")


@dataclass(frozen=True)
class IncrementalEnrichment:
    """An incrementally maintained enriched table in ``folder``, with a watermark on weather arrival time."""

    raw: RawInputs
    folder: str

    @property
    def table(self) -> PartitionedTable:
        """Enriched cycles, partitioned by year; ``changement`` records how each differs from the initial load."""
        schema = build_schema(ENRICHED_CYCLES, changement=STRING)
        return self._table(
            "dataset_enrichi", schema, ["cycle_id"], plausible_year_or_zero("annee")
        )

    @property
    def days(self) -> PartitionedTable:
        """The reading with the lowest id per site and day, partitioned by month."""
        schema = build_schema(WEATHER_DAYS, releve_id=BIGINT)
        return self._table(
            "jours_retenus", schema, list(weather.DAY_KEY), year_month("jour")
        )

    @property
    def medians(self) -> PartitionedTable:
        """Per-site medians; ``refresh`` holds the id of the refresh that last changed them."""
        schema = build_schema(
            site_id=BIGINT,
            **double_fields(*weather.MEDIAN_COLUMNS.values()),
            refresh=INT,
        )
        return self._table("medianes", schema, ["site_id"], F.lit(0))

    @property
    def progress(self) -> CommitLog:
        """The commit log, with one entry per completed build or refresh."""
        return CommitLog(self.raw.spark, f"{self.folder}/progress")

    def build(self, before: datetime | None = None) -> None:
        """Run the initial load from all readings, cycles and quotes, or only those received earlier than ``before``."""
        arrival_filter = (
            F.col("recu_le") < utc_timestamp_literal(before) if before else F.lit(True)
        )
        readings_df, cycles_df, quotes_df = (
            df.where(arrival_filter)
            for df in (self.raw.readings(), self.raw.cycles(), self.raw.quotes())
        )
        with Scratch(self.raw.spark) as scratch:
            days_df = store_bucketed(
                weather.deduplicate_readings(readings_df), scratch.folder(), "site_id"
            )
            self.days.replace(days_df)
            self.medians.replace(
                weather.site_medians(weather.add_features_and_cap(days_df)).withColumn(
                    "refresh", F.lit(0)
                )
            )
            self.table.replace(
                mark_initial_load(
                    enrichment.enrich_cycles(
                        cycles_df, self._cleaned(days_df), self.raw.plots(), quotes_df
                    )
                )
            )
        self.progress.append(
            refresh=0,
            weather_from=(
                before or _get_latest_arrival_time(readings_df) or datetime.min
            ).isoformat(),
        )

    def refresh(self) -> int:
        """Merge the data received since the last commit and return the number of recomputed cycles.

        Every step is idempotent and progress is committed last, so an interrupted refresh can safely be rerun.
        """
        last_commit = self.progress.last()
        refresh_id = last_commit["refresh"] + 1
        watermark = datetime.fromisoformat(last_commit["weather_from"])
        readings_df = self.raw.readings().where(
            F.col("recu_le") >= utc_timestamp_literal(watermark)
        )
        new_readings_df = materialize(weather.deduplicate_readings(readings_df))
        self.days.merge(new_readings_df, version=F.bitwise_not("releve_id"))

        stored_df = self.table.read().drop(CHANGE_COLUMN)
        with Scratch(self.raw.spark) as scratch:
            sites_df = scratch.keep(
                self._affected_sites(new_readings_df, stored_df, refresh_id)
            )
            days_df = store_bucketed(
                filter_and_repartition_by_keys(self.days.read(), sites_df, "site_id"),
                scratch.folder(),
                "site_id",
            )
            self._update_medians(days_df, refresh_id)
            aggregated_df = self._summarise(
                self._stale_cycles(days_df, new_readings_df, stored_df, refresh_id),
                days_df,
            )
        lookup_changed_df = stored_df.join(
            self._with_other_lookups(stored_df), "cycle_id", "left_semi"
        ).select(*_CYCLE_AND_WEATHER_COLUMNS)
        affected_df = aggregated_df.union(
            lookup_changed_df.join(aggregated_df, "cycle_id", "left_anti")
        )
        recomputed_df = materialize(
            self._look_up(affected_df).select(*ENRICHED_CYCLES.names)
        )
        self.table.merge(
            materialize(get_changed_rows(recomputed_df, stored_df, ["cycle_id"]))
        )

        # The watermark is inclusive because more readings may still arrive with the same timestamp.
        self.progress.append(
            refresh=refresh_id,
            weather_from=(
                _get_latest_arrival_time(readings_df) or watermark
            ).isoformat(),
        )
        return recomputed_df.count()

    def _affected_sites(
        self, new_readings_df: DataFrame, stored_df: DataFrame, refresh_id: int
    ) -> DataFrame:
        """Return the sites to reprocess. Their days are shuffled once for medians, change detection and aggregation."""
        new_cycles_df = self.raw.cycles().join(
            stored_df.select("cycle_id", "site_id"),
            ["cycle_id", "site_id"],
            "left_anti",
        )
        return (
            _distinct_site_ids(new_readings_df)
            .union(_distinct_site_ids(new_cycles_df))
            .union(self._moved_sites(refresh_id))
            .distinct()
        )

    def _moved_sites(self, refresh_id: int) -> DataFrame:
        return (
            self.medians.read().where(F.col("refresh") == refresh_id).select("site_id")
        )

    def _update_medians(self, days_df: DataFrame, refresh_id: int) -> None:
        """Upsert changed medians, tagged with the refresh id so that a retried refresh still detects the change."""
        medians_df = weather.site_medians(weather.add_features_and_cap(days_df))
        self.medians.merge(
            get_changed_rows(medians_df, self.medians.read(), ["site_id"]).withColumn(
                "refresh", F.lit(refresh_id)
            )
        )

    def _stale_cycles(
        self,
        days_df: DataFrame,
        new_readings_df: DataFrame,
        stored_df: DataFrame,
        refresh_id: int,
    ) -> DataFrame:
        cycles_df = enrichment.nullify_non_finite_measures(self.raw.cycles())
        join_keys = [*weather.DAY_KEY, "releve_id"]
        changed_days_df = days_df.join(
            new_readings_df.select(*join_keys).hint("shuffle_hash"),
            join_keys,
            "left_semi",
        )
        reimputed_days_df = filter_by_keys(
            days_df.where(~all_not_null(weather.IMPUTED_MEASURES)),
            self._moved_sites(refresh_id),
        )
        affected_ids_df = filter_cycles_covering_days(
            stored_df, changed_days_df.unionByName(reimputed_days_df)
        ).select("cycle_id")
        unaffected_ids_df = stored_df.select("cycle_id").join(
            affected_ids_df, "cycle_id", "left_anti"
        )
        return materialize(cycles_df.join(unaffected_ids_df, "cycle_id", "left_anti"))

    def _summarise(self, cycles_df: DataFrame, days_df: DataFrame) -> DataFrame:
        start_date, end_date = cycles_df.agg(
            F.min("date_semis"), F.max("date_recolte")
        ).first()
        weather_df = self._cleaned(
            days_df.where(F.col("jour").between(F.lit(start_date), F.lit(end_date)))
        )
        return materialize(
            enrichment.with_weather(cycles_df, weather_df).select(
                *_CYCLE_AND_WEATHER_COLUMNS
            )
        )

    def _with_other_lookups(self, stored_df: DataFrame) -> DataFrame:
        """Return the ids of cycles whose plot attributes or rounded annual price differ from the stored values."""
        current_df = self._look_up(
            stored_df.select(
                *_CYCLE_AND_WEATHER_COLUMNS, F.struct(*_LOOKUP_COLUMNS).alias("stored")
            )
        )
        return current_df.where(
            ~F.struct(*_LOOKUP_COLUMNS).eqNullSafe(F.col("stored"))
        ).select("cycle_id")

    def _look_up(self, cycles_df: DataFrame) -> DataFrame:
        return enrichment.with_economics(
            enrichment.with_plot(cycles_df, self.raw.plots()), self.raw.quotes()
        )

    def _cleaned(self, days_df: DataFrame) -> DataFrame:
        return weather.impute_from_medians(
            weather.add_features_and_cap(days_df),
            self.medians.read().hint("shuffle_hash"),
        )

    def _table(
        self, name: str, schema: StructType, keys: list[str], partition_expr: Column
    ) -> PartitionedTable:
        return PartitionedTable(
            self.raw.spark, f"{self.folder}/{name}", schema, keys, partition_expr
        )


@releases_scratch
def enriched_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the enriched cycles, or build them on the first run, and flag changes since the initial load."""
    job = IncrementalEnrichment(
        RawInputs(spark, data_dir),
        output_dir or new_checkpoint_path(spark, "incremental"),
    )
    if job.progress.last():
        log.info("%d cycles were computed again", job.refresh())
    else:
        job.build()
    return job.table.read()


def _distinct_site_ids(df: DataFrame) -> DataFrame:
    return df.select("site_id").distinct()


def _get_latest_arrival_time(readings_df: DataFrame) -> datetime | None:
    return readings_df.agg(F.max("recu_le")).first()[0]
