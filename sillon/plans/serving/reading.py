"""Read-only queries over the outputs of the load, alert and daily jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.errors import MissingDataError
from sillon.execution import run_concurrently, union_all
from sillon.operators import lookups
from sillon.operators.alerts import build_raised_alerts
from sillon.operators.performance import PERFORMANCE_VIEW, plot_results
from sillon.plans.serving.alerts import ALERT_TABLE, ALERT_TABLE_SCHEMA, with_alert_ids
from sillon.sources.enriched import EnrichedStore
from sillon.sources.fallback import read_with_fallback
from sillon.sources.warehouse import SERVING_TABLES, Warehouse, open_warehouse

_CROP_PERFORMANCE_SQL = (
    "SELECT * FROM v_performance_parcelle WHERE :crop IS NULL OR culture = :crop"
)

Query = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ServingReader:
    """Reads the serving tables, falling back to the CSV copies on failure; ``origine`` records the source used.

    An omitted filter matches all rows. If neither source can be read, ``MissingDataError`` is raised.
    """

    warehouse: Warehouse
    copies: EnrichedStore

    def plots(self, crop: str | None = None) -> DataFrame:
        """Return one row per plot."""
        return self._answer(
            "parcelles",
            self.copies.plots_from_csv,
            lambda plots_df: lookups.list_plots(plots_df, crop),
        )

    def cycles(
        self,
        year: int | None = None,
        crop: str | None = None,
        plot: str | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Return the enriched cycles; if ``limit`` is set, keep those with the lowest ids."""

        def query(cycles_df: DataFrame) -> DataFrame:
            filtered_df = lookups.filter_by_values(
                cycles_df, annee=year, culture=crop, parcelle_id=plot
            )
            return (
                filtered_df
                if limit is None
                else lookups.get_cycle_page(filtered_df, limit=limit)
            )

        return self._answer("dataset_enrichi", self.copies.cycles_from_csv, query)

    def weather(
        self,
        start: date | None = None,
        end: date | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Return the cleaned daily weather; if ``limit`` is set, keep the latest days for each site."""

        def query(days_df: DataFrame) -> DataFrame:
            filtered_df = lookups.filter_by_date_range(days_df, start, end)
            return (
                filtered_df
                if limit is None
                else lookups.get_latest_days(filtered_df, limit=limit)
            )

        return self._answer("meteo", self.copies.daily_weather_from_csv, query)

    def performance(self) -> DataFrame:
        """Return performance metrics per farm, plot, crop and year."""
        return self._answer(
            "dataset_enrichi", self.copies.cycles_from_csv, plot_results
        )

    def alerts(self, resolved: bool = False) -> DataFrame:
        """Return the open (or resolved) alerts, newest first.

        The CSV fallback provides only open alerts, without messages, values, thresholds or timestamps.
        """

        def rebuild_alerts_from_csv() -> DataFrame:
            alerts_df = with_alert_ids(
                build_raised_alerts(self.copies.cycles_from_csv())
            )
            return alerts_df.drop("message", "valeur", "seuil", "date_alerte").to(
                ALERT_TABLE_SCHEMA
            )

        return self._answer(
            ALERT_TABLE,
            rebuild_alerts_from_csv,
            lambda alerts_df: lookups.list_alerts_by_status(alerts_df, resolved),
        )

    def totals(self) -> DataFrame:
        """Return the row count, distinct crop count and control total of each unfiltered query, per farm."""
        query_specs = {
            "parcelles": (self.plots, "superficie_ha"),
            "cycles": (self.cycles, "marge_nette_fcfa_ha"),
            "meteo": (self.weather, "precipitation_mm"),
            "performance": (self.performance, "rendement_moy"),
        }

        def compute_totals(name: str, result_df: DataFrame) -> DataFrame:
            crop_count = (
                F.count_distinct("culture")
                if "culture" in result_df.columns
                else F.lit(None).cast("bigint")
            )
            return result_df.groupBy(
                F.lit(name).alias("lecture"), "origine", "site_id"
            ).agg(
                F.count("*").alias("nb_lignes"),
                crop_count.alias("nb_cultures"),
                F.sum(query_specs[name][1]).cast("double").alias("total_controle"),
            )

        return union_all(
            map(
                compute_totals,
                query_specs,
                run_concurrently(
                    self.warehouse.spark, *(read for read, _ in query_specs.values())
                ),
            )
        )

    def _answer(
        self, table_name: str, read_fallback: Callable[[], DataFrame], query: Query
    ) -> DataFrame:
        return read_with_fallback(
            {
                "table": lambda: query(self.warehouse.read(table_name)),
                "csv": lambda: query(read_fallback()),
            }
        )


def open_reader(
    spark: SparkSession, output_dir: str, namespace: str | None = None
) -> ServingReader:
    """Create a reader for the job outputs in ``output_dir`` and, if given, the catalog ``namespace``."""
    return ServingReader(
        open_warehouse(spark, output_dir, namespace),
        EnrichedStore(spark, f"{output_dir}/enriched"),
    )


def serve_cycles(
    enriched_store: EnrichedStore,
    year: int | None = None,
    crop: str | None = None,
    plot: str | None = None,
) -> DataFrame:
    """Read matching cycles with all enriched columns from the Parquet table, falling back to the CSV copy."""
    filters = {"annee": year, "culture": crop, "parcelle_id": plot}
    return read_with_fallback(
        {
            "table": lambda: lookups.filter_by_values(
                enriched_store.cycles(), **filters
            ),
            "csv": lambda: lookups.filter_by_values(
                enriched_store.cycles_from_csv(), **filters
            ),
        }
    )


def query_warehouse(
    warehouse: Warehouse, statement: str, **parameters: object
) -> DataFrame:
    """Run SQL against the serving tables and the performance view, binding each ``:name`` marker from ``parameters``.

    Table names are CTEs scoped to this query, so queries on different warehouses can share a session.
    """
    tables = {
        name: warehouse.read(name)
        for name in (*SERVING_TABLES, ALERT_TABLE)
        if warehouse.exists(name)
    }
    if "dataset_enrichi" in tables:
        tables[PERFORMANCE_VIEW] = plot_results(tables["dataset_enrichi"])
    if not tables:
        raise MissingDataError("the warehouse has no tables; run the load job first")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = statement.replace("{", "{{").replace("}", "}}")
    return warehouse.spark.sql(
        f"WITH {ctes} (\n{escaped_sql}\n)", args=parameters, **tables
    )


def served_plots(
    spark: SparkSession,
    output_dir: str,
    crop: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Read plots from the serving table, falling back to the CSV copy."""
    return open_reader(spark, output_dir, namespace).plots(crop)


def served_cycles(
    spark: SparkSession,
    output_dir: str,
    year: int | None = None,
    crop: str | None = None,
    plot: str | None = None,
    limit: int | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Read enriched cycles from the serving table, falling back to the CSV copy."""
    return open_reader(spark, output_dir, namespace).cycles(year, crop, plot, limit)


def served_weather(
    spark: SparkSession,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
    limit: int | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Read daily weather from the serving table, falling back to the CSV copy."""
    return open_reader(spark, output_dir, namespace).weather(start, end, limit)


def served_alerts(
    spark: SparkSession,
    output_dir: str,
    resolved: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Read the alerts written by the alert job or the daily run, rebuilding them from the CSV copy on failure."""
    return open_reader(spark, output_dir, namespace).alerts(resolved)


def served_performance(
    spark: SparkSession,
    output_dir: str,
    crop: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Query the performance view over the enriched serving table with SQL, as an application would."""
    return query_warehouse(
        open_warehouse(spark, output_dir, namespace), _CROP_PERFORMANCE_SQL, crop=crop
    )


def serving_reads(
    spark: SparkSession, output_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run the plot, cycle, weather and performance queries and return their totals per farm."""
    return open_reader(spark, output_dir, namespace).totals()
