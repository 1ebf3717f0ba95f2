"""Tests for prefix doubling, minimizer segments and repeated passage removal against brute force."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sillon.execution import create_local_dataframe
from sillon.llm import repeats
from sillon.llm.prefix_doubling import find_tied_suffixes
from sillon.llm.repeats import RepeatRules, remove_repeats
from sillon.llm.segments import Segments
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_docs,
    generate_text,
)


def make_corpus():
    """Build a corpus of shared substrings near the length threshold, near-duplicates, periodic texts and edge cases."""
    rng = random.Random(14)
    source = generate_text(rng, 300, "fr")

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(35, 90)]

    texts = [
        f"{sample_substring()}{generate_text(rng, 5)}{sample_substring()}{sample_substring()}"
        for _ in range(120)
    ]
    texts += (
        [replace_random_words(rng, source, 6) for _ in range(10)]
        + [source] * 3
        + ["short"] * 2
    )
    texts += [
        "".join(rng.choices(["a" * 20, "ab" * 9, "b"], k=12)) for _ in range(30)
    ] + ["a" * 49, "a" * 50]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs(generate_text(rng, 40))]


def assert_matches_brute_force(spark, docs, rules):
    cleaned_df = remove_repeats(documents(spark, docs), rules)
    rows = collect_sorted(
        cleaned_df, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    actual = [
        (*counts, len(spans), brute_force.digest(kept_bytes))
        for *counts, spans, kept_bytes in rows
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.repeated_passages(docs, rules.min_bytes)
    )


@given(st.lists(st.text("ab", max_size=90), max_size=4), st.integers(16, 40))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    segments = Segments.of(pa.array(texts, pa.string()), width)
    windows = [
        (text_index, body[start : start + width], anchor)
        for text_index, body, anchor in zip(
            segments.texts, segments.bodies(), segments.anchors
        )
        for start in range(len(body) - width + 1)
    ]
    expected = [
        (text_index, text[start : start + width].encode())
        for text_index, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    assert [window[:2] for window in windows] == expected
    assert len({window[1:] for window in windows}) == len(
        {window[1] for window in windows}
    )


def test_rank_pairs_sort_all_repeated_suffixes_by_prefix(spark):
    rng = random.Random(15)
    bodies = [
        bytes(rng.choices([0, 255], [30, 1], k=rng.randint(40, 120))) for _ in range(20)
    ]
    df = create_local_dataframe(
        spark,
        [(0, *row) for row in enumerate(bodies)],
        "bucket int, id int, body binary",
    )
    rows = collect_sorted(
        find_tied_suffixes(df, "bucket", ["id"], 50),
        "rank",
        "next_rank",
        "id",
        "position",
    )
    prefixes = [
        bodies[body_id][position : position + 50] for _, _, body_id, position in rows
    ]
    assert prefixes == sorted(prefixes)
    assert (
        len(set(prefixes))
        == len({row[:2] for row in rows})
        == len({(row[:2], p) for row, p in zip(rows, prefixes)})
    )
    prefix_counts = Counter(
        body[start : start + 50] for body in bodies for start in range(len(body) - 49)
    )
    assert {prefix_counts[prefix] for prefix in prefix_counts - Counter(prefixes)} == {
        1
    }


@pytest.mark.parametrize(
    "rules",
    [
        RepeatRules(),
        RepeatRules(exchange_bytes=10_000, task_segments=200, hot_segments=3),
        RepeatRules(min_bytes=17),
    ],
    ids=["plain", "hot buckets", "short repeats"],
)
def test_remove_repeats_matches_brute_force(spark, rules):
    assert_matches_brute_force(spark, make_corpus(), rules)


@pytest.mark.parametrize(
    ("task_segments", "by_window"), [(RepeatRules().task_segments, False), (100, True)]
)
def test_frequent_phrase_is_shuffled_by_window_only_above_task_limit(
    spark, monkeypatch, task_segments, by_window
):
    rng = random.Random(16)
    segment_counts = []
    original_repeats_by_window = repeats._repeats_by_window

    def generate_noise():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30))

    def spy_repeats_by_window(segments, rules):
        segment_counts.append(segments.count())
        return original_repeats_by_window(segments, rules)

    monkeypatch.setattr(repeats, "_repeats_by_window", spy_repeats_by_window)
    phrase = "the same words stand in the middle of every one of these texts"
    docs = [(i, generate_noise() + phrase + generate_noise()) for i in range(600)]
    assert_matches_brute_force(spark, docs, RepeatRules(task_segments=task_segments))
    assert [count > 0 for count in segment_counts] == [by_window]


def test_handles_mostly_duplicate_or_null_ids(spark):
    docs = [((i, 70, None)[i % 3], text) for i, (_, text) in enumerate(make_corpus())]
    assert_matches_brute_force(spark, docs, RepeatRules())


def test_spans_are_byte_ranges_and_never_cross_documents(spark):
    passage = "".join(f"{i:02d}" for i in range(25))
    docs = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, f"{passage} {passage}"),
        (4, f"é{passage}!{passage[:49]}"),
    ]
    cleaned_df = remove_repeats(documents(spark, docs, partitions=1))
    assert collect_sorted(cleaned_df, "doc_id", "removed_spans") == [
        (1, []),
        (2, []),
        (3, []),
        (4, [(2, 52)]),
    ]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
