"""Test the query plan properties needed to scale on a large cluster with skewed keys."""

import re
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sillon.execution import (
    run_concurrently,
    configured,
    materialize,
    releases_scratch,
    get_checkpoint_dir,
)
from sillon.operators.keyed import attach
from sillon.plans.inputs import FarmData
from sillon.plans.reports import alerts, lookups, performance
from sillon.sources import files
from tests.helpers import get_executed_plan

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def aggregate_after_skewed_join(spark):
    """Join a fact table with 90% of its rows on one key, then group by the join key and a second column."""
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id % 1000, 1) key", "id % 3 part", "hash(id) x"
    )
    lookup_df = (
        spark.range(1000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("price"))
    )
    return (
        attach(facts_df, lookup_df, ["key"])
        .groupBy("key", "part")
        .agg(F.sum(F.col("x") * F.col("price")))
    )


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark):
    with configured(spark, NO_AUTO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(aggregate_after_skewed_join(spark))


def test_aqe_broadcasts_small_lookup(spark):
    with configured(
        spark,
        NO_AUTO_BROADCAST_CONF
        | {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"},
    ):
        assert "BroadcastHashJoin" in get_executed_plan(
            aggregate_after_skewed_join(spark)
        )


def test_enrichment_avoids_broadcast_nested_loop_single_partition_and_python_udfs(
    spark, sample_dir
):
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_executed_plan(FarmData(spark, sample_dir).enriched())
    assert not re.search(
        "Broadcast|NestedLoop|Cartesian|SinglePartition|Python|Arrow", plan
    )


def test_readings_are_partially_aggregated_before_first_shuffle(spark, sample_dir):
    plan = get_executed_plan(FarmData(spark, sample_dir).clean_weather())
    assert "partial_min_by" in plan.rpartition("Exchange")[2]


def test_alert_reports_prune_unused_columns(spark, sample_dir):
    plan = get_executed_plan(alerts.alert_mix(spark, sample_dir))
    assert not re.search("percentile|temp_moy|vent_max_kmh|ph_sol|prix_fcfa_kg", plan)


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(culture,Maïs)" in get_executed_plan(
        lookups.plots_by_crop(spark, sample_dir, "Maïs")
    )


def test_latest_prices_apply_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(lookups.latest_prices(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "plan", [lookups.alerts_by_state, performance.performance_ranking]
)
def test_rankings_and_quantiles_avoid_single_partition(spark, sample_dir, plan):
    assert not re.search(
        "SinglePartition|percentile", get_executed_plan(plan(spark, sample_dir))
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == str(next(tmp_path.iterdir()))
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_job_cleans_up_own_scratch_tables_across_threads(spark):
    @releases_scratch
    def job(spark):
        dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        return [path for df in dfs for path in df.inputFiles()]

    unrelated_df = materialize(spark.range(3))
    paths = job(spark)
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert unrelated_df.count() == 3
