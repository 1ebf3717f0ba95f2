"""Test how often weather data is shuffled and scanned when it is cleaned and joined to crop cycles."""

import re
from datetime import date

import pytest

from sillon.execution import materialize, create_local_dataframe
from sillon.operators import weather
from sillon.operators.intervals import join_days_to_periods
from sillon.schemas import READINGS
from tests.helpers import get_executed_plan, collect_sorted


@pytest.fixture(scope="module")
def readings(spark):
    """Return two days of readings: 2 per day for each of 1,000 sites, and 1,000 per day for skewed site 1000."""
    columns = (
        "id releve_id",
        "if(id < 4000, id div 4, 1000) site_id",
        "date_from_unix_date(id % 2) jour",
    )
    return materialize(
        spark.range(6000).selectExpr(*columns, "double(id) temp_moy").to(READINGS)
    )


def test_only_skewed_site_is_shuffled_by_day_before_shuffle_by_site(readings):
    plan = get_executed_plan(weather.clean_readings(readings))
    assert len(re.findall("Exchange", plan)) == 2
    assert "EqualTo(site_id,1000)" in plan.rpartition("Exchange")[2]


def test_deduplication_keeps_first_reading_for_skewed_and_unskewed_sites(readings):
    expected = [
        (reading_id // 4, reading_id, reading_id)
        for reading_id in range(4002)
        if reading_id % 4 < 2
    ]
    assert (
        collect_sorted(
            weather.deduplicate_readings(readings), "site_id", "releve_id", "temp_moy"
        )
        == expected
    )


def test_range_join_scans_once_and_adds_no_duplicates_for_any_period_length(spark):
    days_df = materialize(
        spark.range(-5000, 9000).selectExpr("1 site_id", "date_from_unix_date(id) jour")
    )
    periods = [
        (0, 1, date(1970, 1, 1), date(1970, 1, 10)),
        (1, 1, date(1900, 1, 1), date(9999, 12, 31)),
    ]
    schema = "n int, site_id int, date_semis date, date_recolte date"
    joined_df = join_days_to_periods(
        create_local_dataframe(spark, periods, schema), days_df
    )
    assert get_executed_plan(joined_df).count("FileScan") == 1
    assert collect_sorted(joined_df.groupBy("n").count()) == [(0, 10), (1, 14_000)]
