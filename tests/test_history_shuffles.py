"""Test the shuffles a stream performs when recomputing weekly aggregates."""

import re

import pytest
from pyspark.sql import functions as F

from sillon.execution import configured, materialize
from sillon.functions.dates import week_start
from sillon.operators import keyed
from sillon.schemas import READINGS
from sillon.streaming.history import ReadingHistory
from tests.helpers import get_executed_plan, collect_sorted


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_reading_history_is_shuffled_by_site_only(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_limit)
    columns = (
        "id releve_id",
        "id % 3 site_id",
        "date_add(date'2024-01-01', int(id % 14)) jour",
    )
    history = ReadingHistory(spark, str(tmp_path), F.month("jour"))
    months = history.append(spark.range(84).selectExpr(*columns).to(READINGS))
    keys_df = materialize(
        spark.range(4).selectExpr("id % 2 site_id", "date'2024-01-08' week")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        weekly_df = (
            history.days(months, keys_df, week=week_start("jour"))
            .groupBy("site_id", week_start("jour"))
            .count()
        )
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(weekly_df)
        )
        assert shuffle_keys and all(
            re.fullmatch(r"site_id#\d+L", keys) for keys in shuffle_keys
        )
        assert collect_sorted(weekly_df, "site_id", "count") == [(0, 7), (1, 7)]
