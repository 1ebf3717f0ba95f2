"""Tests for license detection: name matching against brute force, and exact, reworded or incomplete notices."""

import random

import pytest

from sillon.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from sillon.llm.licenses import NAME, NOTICE, LicenseRules, scan_licenses
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import documents, sort_rows, make_edge_case_docs, generate_text

MIT = LICENSE_NOTICES[0].text


def collect_license_notices(spark, texts, rules=LicenseRules()):
    rows = collect_sorted(
        scan_licenses(documents(spark, enumerate(texts)), rules), "doc_id", "licenses"
    )
    return [
        [(match.label, match.score) for match in matches if match.evidence == NOTICE]
        for _, matches in rows
    ]


def test_license_names_match_brute_force(spark):
    rng = random.Random(12)
    words = [
        "MIT",
        "apache",
        "General",
        "public",
        "LICENSE",
        "license,",
        "licensed",
        "é",
        "\n",
    ]
    docs = [(i, " ".join(rng.choices(words, k=i % 40))) for i in range(200)]
    docs += make_edge_case_docs("the MIT_License and the GNU General\n# Public License")
    actual = []
    for doc_id, n_words, matches in collect_sorted(
        scan_licenses(documents(spark, docs)), "doc_id", "n_words", "licenses"
    ):
        starts = [match.word for match in matches if match.evidence == NAME]
        labels = ",".join(
            sorted({match.label for match in matches if match.evidence == NAME})
        )
        actual.append(
            (
                doc_id,
                n_words,
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    assert sort_rows(actual) == sort_rows(brute_force.license_names(docs))


def test_each_notice_matches_only_its_own_template(spark):
    rng = random.Random(13)
    texts = [
        f"{generate_text(rng, 30)} {notice.text} {generate_text(rng, 30)}"
        for notice in LICENSE_NOTICES
    ]
    assert collect_license_notices(spark, texts) == [
        [(notice.label, 1)] for notice in LICENSE_NOTICES
    ]


def test_notice_matching_tolerates_small_edits_but_not_missing_key_phrases_or_scattered_words(
    spark,
):
    reworded = (
        MIT.replace("any person", "anyone")
        .replace("a copy", "a lawful copy")
        .replace(", ", ",\n * ")
    )
    scattered = (
        " filler filler filler filler ".join(MIT.split())
        + " free of charge without restriction"
    )
    reworded_hits, missing_phrase_hits, scattered_hits = collect_license_notices(
        spark, [reworded, MIT.replace("free of", "at a"), scattered]
    )
    assert [(label, 0.7 < score < 1) for label, score in reworded_hits] == [
        ("mit", True)
    ]
    assert missing_phrase_hits == scattered_hits == []


def test_custom_rules_are_applied_and_validated(spark):
    rules = LicenseRules(
        {},
        [
            LicenseTemplate(
                "house", "For internal use by the cooperative only", ("internal use",)
            )
        ],
    )
    assert collect_license_notices(
        spark, ["for INTERNAL use by the cooperative only", MIT], rules
    ) == [[("house", 1)], []]
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), LicenseRules({"--": "none"}))


def test_empty_input_returns_empty_output(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
