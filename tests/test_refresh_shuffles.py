"""Test which daily readings an incremental refresh loads and how often it shuffles them."""

from datetime import date, datetime

from sillon.operators import weather
from sillon.plans.refresh.incremental import IncrementalEnrichment
from sillon.sources.raw import RawInputs
from tests.farms import write_tables
from tests.helpers import get_executed_plan, collect_sorted

EARLY, CUT, LATE = (datetime(2024, month, 1) for month in (6, 7, 8))


def test_daily_readings_are_reused_for_medians_and_new_cycles_of_unchanged_sites(
    spark, tmp_path, monkeypatch
):
    readings = [
        {
            "releve_id": reading_id,
            "site_id": site,
            "jour": date(2024, 5, day),
            "precipitation_mm": reading_id,
            "recu_le": received_at,
        }
        for reading_id, (site, day, received_at) in enumerate(
            [(1, 1, EARLY), (2, 1, EARLY), (3, 1, EARLY), (1, 2, LATE)], start=1
        )
    ]
    period = {"date_semis": date(2024, 5, 1), "date_recolte": date(2024, 5, 2)}
    cycles = [
        {"cycle_id": site, "site_id": site, "recu_le": received_at} | period
        for site, received_at in [(1, EARLY), (2, LATE), (3, EARLY)]
    ]
    plans = []
    original_site_medians = weather.site_medians

    def spy_site_medians(daily_df):
        plans.append(get_executed_plan(original_site_medians(daily_df)))
        return original_site_medians(daily_df)

    monkeypatch.setattr(weather, "site_medians", spy_site_medians)
    raw_inputs = RawInputs(
        spark, write_tables(tmp_path / "raw", {"meteo": readings, "production": cycles})
    )
    job = IncrementalEnrichment(raw_inputs, f"{tmp_path}/store")
    job.build(CUT)
    assert job.refresh() == 2
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    expected = [(1, 5, "updated"), (2, 2, "inserted"), (3, 3, "unchanged")]
    assert (
        collect_sorted(
            job.table.read(), "cycle_id", "meteo_pluie_totale_mm", "changement"
        )
        == expected
    )
