"""Test reads of stored tables: filtering, CSV fallback and absence of side effects."""

from dataclasses import replace

import pytest

from sillon.errors import MissingDataError
from sillon.plans.serving import reading

TABLES = {"plots": "parcelles", "cycles": "dataset_enrichi", "weather": "meteo"}


@pytest.mark.parametrize(
    "read", [reading.served_alerts, reading.served_performance, reading.serving_reads]
)
def test_reading_empty_directory_raises_missing_data_error(spark, tmp_path, read):
    with pytest.raises(MissingDataError):
        read(spark, str(tmp_path))
    assert not any(tmp_path.iterdir())
