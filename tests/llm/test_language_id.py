"""Tests for language identification, including profile encoding and held-out accuracy."""

import re

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from holdfast.llm import language_id
from holdfast.llm.jobs import document_languages
from holdfast.llm.language_id import (
    TextEncoder,
    LanguageModel,
    calibrate_language_model,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from holdfast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 200, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (20, "12 34", "yy"),
        (21, generate_text(9, 9), None),
    ]
    return fit_language_model(
        create_docs_df(spark, TRAINING_ROWS + invalid_rows, "lang string")
    )


def test_profile_equals_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language_id, "_NGRAMS", 7)
    encoder = TextEncoder(dimensions=100)
    texts = ["Größe, GRÖSSE... 12 a", "", "?!", "x", "漢字かな 𐐀"]
    for text, profile in zip(texts, encoder.bundle(texts, range(5), 5), strict=True):
        normalized = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
        vectors = encoder.letter_vectors(np.array([ord(c) for c in normalized])).astype(
            int
        )
        trigrams = (
            np.roll(vectors[:-2], 2, 1) * np.roll(vectors[1:-1], 1, 1) * vectors[2:]
        )
        assert_array_equal(profile, trigrams.sum(axis=0))


def test_training_ignores_invalid_rows_and_partitioning(spark, model):
    refit_model = fit_language_model(
        create_docs_df(spark, TRAINING_ROWS[::-1], "lang string").coalesce(1)
    )
    assert model.languages == refit_model.languages == ("de", "en", "ru")
    assert_array_equal(model.prototypes, refit_model.prototypes)


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark, model):
    long_text = generate_text(1, 60_000, "de") + " " + generate_text(2, 150_000, "ru")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, long_text),
        (None, generate_text(3, 4).upper()),
    ] * 2
    docs_df = with_conflicting_columns(create_docs_df(spark, rows), "lang", "score")
    result = identify_languages(docs_df, model).drop("text").collect()
    actual = {row.doc_id: (row.lang, row.lang_pred, row.score > 0) for row in result}
    undetermined = dict.fromkeys((1, 2, 3), ("mine", "und", False))
    assert actual == undetermined | {
        4: ("mine", "ru", True),
        None: ("mine", "en", True),
    }
    assert len(result) == 10 and all(0 <= row.score <= 1 for row in result)


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    rows = [
        (1, generate_text(1, 5)),
        (2, generate_text(2, 50, "de")),
        (3, "αυτό είναι ένα άλλο αλφάβητο"),
        (4, None),
    ]
    docs_df = create_docs_df(spark, rows)
    assert sorted(filter_by_language(docs_df, model).collect()) == rows[:2]
    assert filter_by_language(docs_df, model, ["de"]).collect() == rows[1:2]


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs_df = create_docs_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], "lang string"
    )
    result = identify_languages(docs_df, fit_language_model(docs_df)).collect()
    assert {(row.lang_pred, row.score) for row in result} == {("a", 1)}
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs_df, max_languages=1)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = create_docs_df(spark, [], "lang string")
    assert identify_languages(empty_df, model).collect() == []
    result_df = identify_languages(
        create_docs_df(spark, [(1, "text")]), fit_language_model(empty_df)
    )
    assert result_df.collect() == [(1, "text", "und", 0)]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labeled_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_pdf = (
        document_languages(spark, sample_dir)
        .join(labeled_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        len(held_out_pdf) > 300
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    )


def test_calibration_scores_each_text_once(spark):
    docs_df = create_docs_df(
        spark, [(n, generate_text(n, 50), "en") for n in range(10)], "lang string"
    )
    model = fit_language_model(docs_df)
    n_scored = spark.sparkContext.accumulator(0)

    class CountingModel(LanguageModel):
        def rate(self, texts):
            n_scored.add(len(texts))
            return model.rate(texts)

    calibrate_language_model(
        docs_df, CountingModel(model.encoder, model.languages, model.prototypes)
    )
    assert n_scored.value == 10
