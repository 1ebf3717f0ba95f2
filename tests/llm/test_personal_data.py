"""Tests for PII detection against reference regular expressions, pattern bootstrapping and redaction.

All addresses, numbers and account names in this module are synthetic.
"""

import random

from sillon.execution import create_local_dataframe
from sillon.llm import personal_data
from sillon.llm.identifiers import PII_KINDS
from sillon.llm.personal_data import find_personal_data, redact_personal_data
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import documents, sort_rows, make_edge_case_docs

FRAGMENTS = (
    "4111111111111111|4111 1111-1111 1111|4111111111111112|a.b@example.org|@x.y|_|.|-| | | |+|+1 (202) 555-0100|"
    "192.0.2.1|0.00255.1.1|256|1.|7|😀|é|x|(|\n"
).split("|")


def collect_discovered_spans(spark, texts, **options):
    """Return (text, kind, iteration) for each bootstrapped span, excluding the validated matches of iteration 0."""
    rows = collect_sorted(
        find_personal_data(documents(spark, enumerate(texts)), **options),
        "doc_id",
        "text",
        "pii_spans",
    )
    all_spans = [
        (text[span.start : span.end], span.kind, span.iteration)
        for _, text, spans in rows
        for span in spans
    ]
    return [span for span in all_spans if span[-1] > 0]


def test_validated_spans_match_reference_patterns(spark):
    rng = random.Random(16)
    docs = [(i, "".join(rng.choices(FRAGMENTS, k=i % 30))) for i in range(400)]
    docs += make_edge_case_docs("mail a@b.c_d@e.f from 10.0.0.1")
    result_df = find_personal_data(documents(spark, docs))
    actual = []
    for doc_id, spans in collect_sorted(result_df, "doc_id", "pii_spans"):
        validated_spans = [span for span in spans if span.iteration == 0]
        labels = ",".join(
            f"{span.kind}:{span.start}:{span.end}" for span in validated_spans
        )
        counts = (
            sum(span.kind == kind for span in validated_spans) for kind in PII_KINDS
        )
        actual.append((doc_id, *counts, brute_force.digest(labels)))
    assert sort_rows(actual) == sort_rows(brute_force.personal_data_spans(docs))
    assert "Python" not in get_executed_plan(result_df)


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "1" * 200_000,
        "10.0.0.1, " * 20_000,
    ]
    counts_df = find_personal_data(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(pii_spans) AS size"
    )
    assert collect_sorted(counts_df) == list(enumerate([0, 0, 1, 0, 20_000]))


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, monkeypatch
):
    monkeypatch.setattr(personal_data, "MAX_BROADCAST_PHRASES", 0)
    texts = [f"Please contact user{i}@example.org" for i in range(12)]
    texts += [f"Please contact @handle{i}" for i in range(3)]
    texts += [f"Posted by @handle{i}" for i in (0, 1, 2, 9)]
    texts += [
        "Thanks, @handle9!",
        "Order 12345678 has shipped",
        "Please contact support",
    ]
    first_discovered = [(f"@handle{i}", "email", 2) for i in range(3)]
    assert collect_discovered_spans(spark, texts) == 2 * first_discovered + 2 * [
        ("@handle9", "email", 3)
    ]


def test_no_patterns_are_learned_from_common_words_or_duplicate_texts(spark):
    texts = [f"the user{i}@example.org" for i in range(6)] + [
        "the 2024-01-01",
        "the end " * 100,
    ]
    texts += ["Write to one@example.org"] * 10 + ["Write to ROOM-101"]
    assert collect_discovered_spans(spark, texts) == []


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    texts = [f"Member no. AB-{i}00{i}" for i in range(5)]
    seed_rows = [(text[11:], "member") for text in texts[:4]]
    seeds_df = create_local_dataframe(
        spark, [*seed_rows, (None, None)], "value string, kind string"
    )
    assert collect_discovered_spans(spark, texts, seeds=seeds_df)[3:] == [
        ("AB-3003", "member", 1),
        ("AB-4004", "member", 2),
    ]


def test_redaction_replaces_entire_spans_and_preserves_other_text(spark):
    cases = [
        ("😀é 192.0.2.1,😀 a.b@example.org!", "😀é <ip>,😀 <email>!"),
        ("root@192.0.2.1.example.org or +1 (202) 555-0100", "<email> or <phone>"),
        ("call +1 202 555 0100@example.org now", "call <phone> now"),
        ("10.0.0.1, " * 20_000, "<ip>, " * 20_000),
        ("nothing here", "nothing here"),
        ("", ""),
        (None, None),
    ]
    df = documents(spark, enumerate(text for text, _ in cases))
    redacted_df = redact_personal_data(df)
    assert redacted_df.columns == df.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == list(
        enumerate(expected for _, expected in cases)
    )
    assert "Python" not in get_executed_plan(redacted_df)


def test_empty_input_returns_empty_output(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
