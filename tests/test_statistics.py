"""Test ranks, quantiles and correlations against brute force, with groups spanning multiple partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sillon.execution import configured, create_local_dataframe
from sillon.operators import alerts, ordering
from sillon.plans.reports.alerts import alerted_plots_approx
from tests.helpers import collect_by_key, collect_sorted


@pytest.fixture
def values(spark):
    """Yield rows and their DataFrame, with one skewed group, many small groups, ties and nulls.

    Partition coalescing is disabled so that all eight partitions are kept.
    """
    rng = np.random.default_rng(5)
    groups = np.where(rng.random(900) < 0.5, 7, rng.integers(0, 40, 900))
    samples = [
        None if rng.random() < 0.05 else round(rng.normal(0, 9), 1) for _ in groups
    ]
    rows = list(zip(range(900), groups.tolist(), samples))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield rows, create_local_dataframe(spark, rows, "id int, g int, x double")


def assert_within_rank_error(estimate, population, probability):
    sorted_values = np.sort(population.dropna())
    low = np.floor((probability - 0.01) * len(sorted_values))
    high = np.ceil((probability + 0.01) * len(sorted_values))
    assert (
        estimate in sorted_values[max(int(low) - 1, 0) : int(high)]
        if len(sorted_values)
        else estimate is None
    )


def test_row_numbers_are_consecutive_across_partitions(values):
    rows, df = values
    numbered_df = ordering.with_row_number(df, [F.desc("g"), "id"])
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_sorted(numbered_df, "rang", "id") == [
        (row_number, row[0]) for row_number, row in enumerate(expected, start=1)
    ]


def test_ties_share_a_rank_and_nulls_rank_last(values):
    rows, df = values
    ranks_by_id = collect_by_key(
        ordering.with_descending_ranks(df, "x", overall=[], in_group=["g"]), "id"
    )
    for row_id, group, value in rows:
        higher_row_groups = [
            g for _, g, x in rows if x is not None and (value is None or x > value)
        ]
        assert (ranks_by_id[row_id].overall, ranks_by_id[row_id].in_group) == (
            len(higher_row_groups) + 1,
            higher_row_groups.count(group) + 1,
        )


def test_quantiles_are_exact(values):
    rows, df = values
    probabilities = (0, 0.05, 0.25, 0.5, 0.9, 1)
    distribution_df = ordering.with_cumulative_counts(
        ordering.compute_value_counts(df, ["g"], "x"), ["g"]
    )
    for group, *quantiles in (
        distribution_df.groupBy("g")
        .agg(*map(ordering.quantile, probabilities))
        .collect()
    ):
        population = [x for _, g, x in rows if g == group and x is not None]
        assert quantiles == pytest.approx(np.quantile(population, probabilities))


@pytest.fixture
def awkward_columns(spark):
    rows = [
        (n, -2.0 * n if n else None, 0.1, None, 0.7 if n else 5.0) for n in range(30)
    ]
    return create_local_dataframe(
        spark, rows, "a int, b double, constant double, empty double, nearly double"
    ).repartition(7)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    columns = (
        "'A' type_alerte",
        "'Maïs' culture",
        "2024 annee",
        "concat('P-', id) parcelle_id",
        "id div 3 site_id",
    )
    alerts_df = spark.range(150_000).selectExpr(*columns)
    baseline = alerts.summarize_alert_coverage(alerts_df).first()
    with_duplicates = alerts.summarize_alert_coverage(
        alerts_df.union(alerts_df)
    ).first()
    assert (
        baseline[-2:]
        == with_duplicates[-2:]
        == pytest.approx((150_000, 50_000), rel=0.05)
    )
