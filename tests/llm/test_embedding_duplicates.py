"""Tests for the inverted multi-index and embedding clustering against an all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sillon.execution import create_local_dataframe
from sillon.llm.embedding_duplicates import (
    CosineSearchConfig,
    cluster_embeddings,
    estimate_link_recall,
)
from sillon.llm.multi_index import MultiIndex
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, sort_rows


def embeddings(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def make_clustered_embeddings(sizes, noise_stds, width):
    """Generate clusters of noisy copies of random vectors, with random scaling and shuffled ids."""
    rng = np.random.default_rng(17)
    clusters = [
        rng.normal(size=width) + rng.normal(0, std, (size, width))
        for size, std in zip(sizes, noise_stds)
    ]
    vectors = np.vstack(clusters) * rng.choice([0.5, 4], (sum(sizes), 1))
    return list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))


def test_cells_are_probed_in_order_of_distance():
    rng = np.random.default_rng(18)
    codebook_a = rng.normal(size=(9, 4))
    codebook_b = rng.normal(size=(7, 3))
    vectors = rng.normal(size=(50, 7))
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    nearest = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert (
        MultiIndex((codebook_a, codebook_b), probes=20).nearest_cells(vectors)
        == nearest[:, :20]
    ).all()


def test_pairs_near_threshold_reach_target_recall_without_false_positives(spark):
    rows = make_clustered_embeddings([3] * 1000, [0.22] * 1000, width=32)
    df = embeddings(spark, rows)
    config = CosineSearchConfig(cell_size=8, recall=0.95)
    clusters_df = cluster_embeddings(df, config)
    actual = np.array(collect_sorted(clusters_df, "vec_id", "n_links", "component_id"))
    exact = np.array(sort_rows(brute_force.near_duplicate_embeddings(rows)))
    assert (actual[:, 1] <= exact[:, 1]).all() and (
        exact[actual[:, 2], 2] == exact[:, 2]
    ).all()
    assert actual[:, 1].sum() >= 0.95 * exact[:, 1].sum() > 1000
    assert estimate_link_recall(df, clusters_df, every=10) == pytest.approx(
        actual[::10, 1].sum() / exact[::10, 1].sum()
    )


def test_link_counts_are_exact_for_skewed_cells_with_dense_cores_and_tiling(spark):
    rows = make_clustered_embeddings(
        [300, 200, 150, 100, *[1] * 100], [0.02, 0.16, 0.25, 0, *[0] * 100], width=16
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, rows),
        CosineSearchConfig(cell_size=250, block_size=60, recall=1),
    )
    assert collect_sorted(clusters_df) == sort_rows(
        brute_force.near_duplicate_embeddings(rows)
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(2 * invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (6, [1.0, 1.0, 0.0]),
        (7, [3.0]),
        (8, [-1.0, -1.0]),
    ]
    rows += [
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [1e300, 1e300]),
        (-4, [1e-300, 1e-300]),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, 6, 7, 8, *range(100, 112))
    ]
    duplicates = [(vec_id, 3, -4, vec_id == -4) for vec_id in (2, 2, 3, -4)]
    assert collect_sorted(cluster_embeddings(embeddings(spark, rows))) == sort_rows(
        singletons + duplicates
    )


def test_empty_input_returns_empty_output(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
