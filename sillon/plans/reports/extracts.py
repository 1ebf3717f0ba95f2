"""Dashboard extracts, all derived from a single run of the enrichment job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sillon.execution import (
    run_concurrently,
    new_checkpoint_path,
    releases_scratch,
    count_rows_per_frame,
    create_local_dataframe,
)
from sillon.operators import alerts, performance
from sillon.operators.lookups import filter_by_crops
from sillon.operators.profiling import box_statistics
from sillon.operators.weather import summarize_site_climate
from sillon.plans.enrichment.job import rebuild_enriched
from sillon.plans.inputs import FarmData
from sillon.plans.reports.standing import MAIN_CROPS
from sillon.sources.enriched import EnrichedStore
from sillon.sources.stored import store


def publish_extracts(enriched_store: EnrichedStore, output_dir: str) -> DataFrame:
    """Write each extract of the enriched data to its own directory and return its dashboard page and row count."""
    cycles_df = enriched_store.cycles()
    daily_df = enriched_store.daily_weather()
    weekly_df = enriched_store.weekly_weather()
    extracts_by_page = {
        "ensemble": {
            "overview_kpis": lambda: performance.compute_network_kpis(cycles_df),
            "alerted_plot_list": lambda: alerts.list_alerted_plots_by_farm(
                alerts.build_raised_alerts(cycles_df)
            ),
            "yield_by_crop": lambda: performance.rank_crops_by_yield(cycles_df),
            "season_performance": lambda: performance.summarize_by_season(cycles_df),
        },
        "meteo": {
            "weather_kpis": lambda: summarize_site_climate(daily_df),
            "weekly_weather": lambda: weekly_df,
            "alerted_cycles": lambda: alerts.filter_cycles_with_alerts(cycles_df),
        },
        "parcelles": {
            "yield_box_by_plot": lambda: box_statistics(
                cycles_df, ["parcelle_id", "culture"], "rendement_t_ha"
            ),
            "fertility_by_plot": lambda: performance.summarize_plot_fertility(
                filter_by_crops(cycles_df, MAIN_CROPS), cycles_df
            ),
        },
        "marche": {
            "crop_economics": lambda: performance.summarize_crop_financials(cycles_df),
            "profitability_table": lambda: performance.summarize_profitability(
                cycles_df
            ),
        },
    }
    page_by_extract = {
        name: page for page, extracts in extracts_by_page.items() for name in extracts
    }

    def write_extract(name: str) -> DataFrame:
        return store(
            extracts_by_page[page_by_extract[name]][name](), f"{output_dir}/{name}"
        )

    extract_dfs = run_concurrently(
        enriched_store.spark,
        *(partial(write_extract, name) for name in page_by_extract),
    )
    rows = [
        (name, page_by_extract[name], count)
        for name, count in count_rows_per_frame(
            dict(zip(page_by_extract, extract_dfs))
        ).items()
    ]
    return create_local_dataframe(
        enriched_store.spark, rows, "extrait string, page string, nb_lignes bigint"
    )


@releases_scratch
def dashboard_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the raw data once and publish the dashboard extracts from the result."""
    output_dir = output_dir or new_checkpoint_path(spark, "dashboard")
    data = FarmData(spark, data_dir)
    enriched_store = data.stored or rebuild_enriched(
        data, data.clean_weather(), f"{output_dir}/enriched"
    )
    return publish_extracts(enriched_store, f"{output_dir}/extracts")
