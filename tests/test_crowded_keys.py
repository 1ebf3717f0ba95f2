"""Tests for detecting skewed keys without counting rows for every key."""

from sillon.execution import materialize
from sillon.operators import keyed, weather
from sillon.schemas import READINGS
from tests.helpers import collect_sorted


def test_uniform_keys_produce_no_skewed_buckets(spark):
    for n_rows in (0, 500_000):
        df = spark.range(n_rows)
        assert df.where(keyed.is_in_skewed_bucket(df, ["id"])).isEmpty()


def test_detects_skewed_site_without_high_cardinality_group_by(spark, monkeypatch):
    readings_df = materialize(
        spark.range(330_000).selectExpr("if(id < 300000, id, 7) site_id").to(READINGS)
    )
    group_counts = []
    original_group_by = type(readings_df).groupBy

    def spy_group_by(df, *keys):
        group_counts.append(df.select(*keys).distinct().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(readings_df), "groupBy", spy_group_by)
    skewed_df = readings_df.where(weather._is_skewed_site(readings_df))
    assert max(group_counts) <= keyed.NUM_KEY_BUCKETS
    assert collect_sorted(skewed_df.select("site_id").distinct()) == [(7,)]
