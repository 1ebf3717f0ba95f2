"""Tests for hyperdimensional language identification: vector operations, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest

from sillon.execution import create_local_dataframe
from sillon.llm.language import LetterVectorSpace, fit_language_model, identify_language
from tests.helpers import collect_sorted
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_docs, generate_text


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(3)
    rows = [
        (lang, generate_text(rng, 80, lang)) for lang in SYLLABLES for _ in range(20)
    ]
    return [*rows, rows[0], (None, "no label"), ("xx", None), ("xx", "123")]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_model(create_labelled_df(spark, training_rows))


def bundle_trigrams(space, text):
    trigrams = space.trigrams(text.encode())
    return space.bundle(trigrams, np.array([0, len(trigrams)]))[0]


def test_binding_preserves_letter_order_and_ignores_case_and_non_letters():
    space = LetterVectorSpace()
    assert set(bundle_trigrams(space, "a")) == {-1, 1}
    assert (bundle_trigrams(space, "Abc!") == bundle_trigrams(space, "1 aBC")).all()
    assert (
        abs(
            np.corrcoef(bundle_trigrams(space, "abc"), bundle_trigrams(space, "cba"))[
                0, 1
            ]
        )
        < 0.06
    )


def test_prototype_is_normalized_sum_of_training_vectors(model, training_rows):
    assert model.languages == ("en", "fr", "ru")
    total = sum(
        bundle_trigrams(model.space, text)
        for lang, text in training_rows
        if lang == "en"
    )
    np.testing.assert_allclose(model.prototypes[0], total / np.linalg.norm(total))


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(4)
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    docs = [
        (i, generate_text(rng, rng.randint(5, 200), lang))
        for i, lang in enumerate(labels)
    ]
    assert collect_sorted(
        identify_language(documents(spark, docs), model), "doc_id", "lang_pred"
    ) == list(enumerate(labels))


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    docs = [
        *make_edge_case_docs("ое"),
        (1, "12 + ½ 😀"),
        (2, f"{'1 ' * 50_000}{generate_text(random.Random(5), 30, 'fr')}"),
    ]
    rows = collect_sorted(
        identify_language(documents(spark, docs), model),
        "doc_id",
        "text",
        "lang_pred",
        "score",
    )
    assert len(rows) == len(docs)
    for doc_id, text, lang, score in rows:
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")
        assert doc_id != 2 or lang == "fr"


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(documents(spark, []), model).isEmpty()
    result_df = identify_language(
        documents(spark, [(1, "text")]),
        fit_language_model(create_labelled_df(spark, [])),
    )
    assert collect_sorted(result_df, "lang_pred", "score") == [("und", 0)]


def test_fit_rejects_too_many_distinct_labels(spark, training_rows):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(create_labelled_df(spark, training_rows), max_languages=2)
