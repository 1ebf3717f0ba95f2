"""Tests for the Chosen Path similarity join and connected components against an all-pairs reference."""

import random

import pytest

from sillon.execution import create_local_dataframe
from sillon.llm.components import connected_components
from sillon.llm.frames import StepMaterializer
from sillon.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_docs,
    generate_text,
)


def make_near_duplicate_corpus():
    """Build a corpus of near-duplicates around the threshold, chained edits, shared and short texts, and edge cases."""
    rng = random.Random(6)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 150)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, original, rng.randint(0, 7)) for _ in range(120)
    ] + chain
    texts += [f"{passage} {generate_text(rng, 40)}" for _ in range(80)] + [
        generate_text(rng, 100) for _ in range(30)
    ]
    texts += [
        "One",
        " ONE\t",
        "one two",
        "One  two",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs(original)]


@pytest.mark.parametrize(
    "settings",
    [
        ChosenPathConfig(3, 0.85),
        ChosenPathConfig(3, 0.85, leaf_size=8, block_shingles=12_000),
        ChosenPathConfig(5, 0.8),
    ],
    ids=["plain", "split nodes and tiles", "five words"],
)
def test_clusters_match_brute_force(spark, settings):
    docs = make_near_duplicate_corpus()
    expected = brute_force.near_duplicate_documents(
        docs, settings.shingle_words, round(100 * settings.threshold)
    )
    assert collect_sorted(
        cluster_near_duplicates(documents(spark, docs), settings)
    ) == sort_rows(expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    df = documents(
        spark,
        [
            (1, make_text("a", 102)),
            (2, make_text("a", 87)),
            (3, make_text("b", 102)),
            (4, make_text("b", 86)),
        ],
    )
    clusters_df = cluster_near_duplicates(df, ChosenPathConfig(3, 0.85))
    assert collect_sorted(clusters_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_row_per_cluster(spark):
    df = documents(
        spark,
        [
            (2, "same text"),
            (2, "same text"),
            (3, "Same text"),
            (4, None),
            (None, "same text"),
        ],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted(deduped_df, "doc_id", "kept") == [
        (None, "extra"),
        (2, "extra"),
        (4, "extra"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 3),
    ]
    with StepMaterializer(spark) as materializer:
        roots = dict(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long"), materializer
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
