"""Tests for line deduplication against brute force, and for the LSM-style line hash index."""

import random

import pytest

from sillon.llm.line_dedup import dedup_lines, drop_frequent_lines, hash_lines
from sillon.llm.line_runs import LineDedupRules, LineHashIndex
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import documents, sort_rows, make_edge_case_docs, generate_text

FOOTER = "Subscribe to our newsletter for all the latest news"


def make_corpus():
    rng = random.Random(9)
    lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        "é" * 40,
        "É" * 40,
        "é" * 39,
        "",
        *(f"{n} {FOOTER}" for n in range(40)),
    ]
    docs = [
        (i, "\n".join([*rng.choices(lines, k=4), generate_text(rng, 20)]))
        for i in range(60)
    ]
    return [
        *docs,
        (70, "\n".join(["only here, but more than five times in this one text"] * 6)),
        *make_edge_case_docs(FOOTER),
    ]


def report(cleaned_df):
    rows = collect_sorted(cleaned_df, "doc_id", "n_lines", "n_dropped", "kept_text")
    return sort_rows((*counts, brute_force.digest(text)) for *counts, text in rows)


@pytest.mark.parametrize("batches", [1, 4])
def test_dedup_lines_matches_brute_force(spark, batches):
    cleaned_df = dedup_lines(documents(spark, make_corpus()), batches=batches)
    assert report(cleaned_df) == sort_rows(brute_force.boilerplate_lines(make_corpus()))


def test_reopened_index_accepts_out_of_order_and_overlapping_batches(spark, tmp_path):
    docs = make_corpus()
    index_dir = f"{tmp_path}/it's an index"
    levels = []
    for batch in (docs[40:], docs[:20], docs[10:50]):
        index = LineHashIndex(spark, index_dir, buckets=2, fanout=2)
        index.add(hash_lines(documents(spark, batch)))
        levels.append(sorted(index.levels.values()))
    assert levels == [[0], [1], [0, 1]]
    docs_df = documents(spark, docs)
    cleaned_df = drop_frequent_lines(
        docs_df, hash_lines(docs_df), LineHashIndex(spark, index_dir)
    )
    assert report(cleaned_df) == sort_rows(brute_force.boilerplate_lines(docs))
    with pytest.raises(ValueError, match="other rules"):
        LineHashIndex(spark, index_dir, LineDedupRules(min_docs=2))


def test_add_writes_only_entries_not_covered_by_existing_runs(spark, tmp_path):
    index = LineHashIndex(spark, str(tmp_path), buckets=2)
    index.add(hash_lines(documents(spark, [(i, FOOTER) for i in range(10, 30)])))
    index.add(hash_lines(documents(spark, [(3, FOOTER), (29, FOOTER), (40, FOOTER)])))
    stored_runs = [
        collect_sorted(spark.read.parquet(f"{tmp_path}/{run}"), "holders")
        for run in index.levels
    ]
    assert stored_runs == [[([29, 28, 27, 26, 25],)], [([40],)]]


def test_empty_input_returns_empty_output(spark):
    assert dedup_lines(documents(spark, []), batches=1).isEmpty()
