"""Test merges, the incremental refresh and the daily run, including crash recovery and reruns."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from sillon.execution import create_local_dataframe
from sillon.plans.refresh.incremental import (
    IncrementalEnrichment,
    enriched_incremental_refresh,
)
from sillon.schemas import STRING, build_schema
from sillon.sources.ledger import CommitLog
from sillon.sources.raw import RawInputs
from tests.farms import write_tables
from tests.helpers import collect_sorted

RUN_AT = datetime(2025, 2, 1, 6)
END_OF_CAMPAIGN = datetime(2024, 12, 1)


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses the job's exception handlers."""


def crash_before_commit(monkeypatch, *, when):
    """Simulate a crash just before appending a commit log entry that matches the ``when`` predicate."""
    original_append = CommitLog.append

    def append_or_crash(commit_log, **entry):
        if when(entry):
            raise SimulatedCrash
        original_append(commit_log, **entry)

    monkeypatch.setattr(CommitLog, "append", append_or_crash)


def create_versioned_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, value string, version int")


def test_refresh_recomputes_only_cycles_affected_by_new_records(spark, tmp_path):
    def make_reading(reading_id, day, rainfall_mm, received_at=RUN_AT):
        metadata = {"releve_id": reading_id, "site_id": 1, "recu_le": received_at}
        return metadata | {"jour": date(2024, 5, day), "precipitation_mm": rainfall_mm}

    def make_cycle(cycle_id, sowing_day, harvest_day):
        period = {
            "date_semis": date(2024, 5, sowing_day),
            "date_recolte": date(2024, 5, harvest_day),
        }
        return {
            "cycle_id": cycle_id,
            "site_id": 1,
            "recu_le": datetime(2024, 6, 1),
        } | period

    def create_job(name, readings):
        default_measures = dict.fromkeys(
            ("temp_max", "temp_min", "temp_moy", "evapotranspiration"), 20
        )
        tables = {
            "meteo": [row | default_measures for row in readings],
            "production": [make_cycle(1, 1, 2), make_cycle(2, 3, 4)],
        }
        return IncrementalEnrichment(
            RawInputs(spark, write_tables(tmp_path / name, tables)), f"{tmp_path}/store"
        )

    initial_readings = [
        make_reading(day, day, rainfall_mm, datetime(2024, 6, 1))
        for day, rainfall_mm in enumerate([2, 2, 2, None], start=1)
    ]
    create_job("first", initial_readings).build(END_OF_CAMPAIGN)
    no_op_readings = [
        *initial_readings,
        make_reading(10, 10, 9),
        make_reading(11, 1, 99),
    ]
    assert create_job("outside", no_op_readings).refresh() == 0

    high_rainfall_job = create_job(
        "wet", [*no_op_readings, *(make_reading(day, day, 9) for day in range(20, 25))]
    )
    assert high_rainfall_job.refresh() == 1
    assert collect_sorted(
        high_rainfall_job.table.read(), "meteo_pluie_totale_mm", "changement"
    ) == [(4, "unchanged"), (11, "updated")]
