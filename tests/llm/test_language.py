"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import zlib

import pytest

from brokerlake.llm import jobs
from brokerlake.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows

# Synthetic training texts.
ENGLISH = "morning people walking through gardens towards their houses without thinking about weather"
GERMAN = "morgens laufen leute durch gärten zwischen ihren häusern während niemand wetter beachtet"
TRAINING_SAMPLES = [
    (ENGLISH, "en"),
    (GERMAN, "de"),
    (GERMAN, "de"),
    (None, "fr"),
    ("", "es"),
    ("unlabelled words", None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(
        make_df(spark, "text string, lang string", TRAINING_SAMPLES), min_margin=0.1
    )


def predict_languages(spark, model: LanguageModel, *texts: str | None) -> list[tuple]:
    predictions_df = identify_languages(
        make_df(spark, "place int, text string", enumerate(texts)), model
    )
    return [row[1:] for row in collect_sorted_rows(predictions_df.drop("text"))]


def test_held_out_accuracy_is_high_and_errors_have_low_margins(
    spark, sample_dir, sample_documents
):
    predictions = collect_sorted_rows(jobs.document_languages(spark, sample_dir))
    expected_split = [
        (doc["doc_id"], zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        for doc in sample_documents
    ]
    assert [row[:2] for row in predictions] == expected_split
    is_correct = [
        row[2] == doc["lang"]
        for row, doc in zip(predictions, sample_documents)
        if row[1]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(rejected for *_, rejected in predictions) <= 0.01 * len(predictions)
    median_margin = sorted(row[3] for row in predictions)[len(predictions) // 2]
    assert all(
        row[3] < median_margin
        for row, doc in zip(predictions, sample_documents)
        if row[2] != doc["lang"]
    )


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(spark, model):
    assert sorted(model.dictionaries) == ["de", "en"]
    predictions = predict_languages(
        spark,
        model,
        None,
        "",
        "12 + 3 = 15 👍",
        "后来",
        ENGLISH.upper(),
        GERMAN,
        f"{ENGLISH} {GERMAN}",
    )
    assert predictions[:4] == [("und", 0.0, True)] * 3 + [("de", 0.0, True)]
    assert [
        (lang, 0.5 < score <= 1, rejected) for lang, score, rejected in predictions[4:6]
    ] == [
        ("en", True, False),
        ("de", True, False),
    ]
    assert predictions[6][2]


def test_identifies_single_words_and_breaks_ties_by_language_frequency(spark):
    model = fit_language_model(
        make_df(
            spark,
            "text string, lang string",
            [*TRAINING_SAMPLES, ("more english", "en")],
        )
    )
    predictions = predict_languages(spark, model, "Morgens.", "weather", "后来")
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        ("de", False),
        ("en", False),
        ("en", True),
    ]


def test_suffix_of_very_long_text_affects_prediction(spark, model):
    prefix = "people " * 500_000
    prefix_only, with_short_suffix, with_long_suffix = predict_languages(
        spark, model, prefix, prefix + GERMAN, prefix + f"{GERMAN} " * 150_000
    )
    assert with_short_suffix[1] < prefix_only[1]
    assert [
        (lang, rejected) for lang, _, rejected in (prefix_only, with_long_suffix)
    ] == [("en", False), ("de", False)]


def test_repeated_words_outweigh_short_foreign_passage(spark, model):
    predictions = predict_languages(
        spark, model, "people " * 500_000 + GERMAN, GERMAN + f" {ENGLISH}" * 200
    )
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        ("en", False)
    ] * 2


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(
    spark, sample_documents
):
    training_rows = [(doc["text"], doc["lang"]) for doc in sample_documents]
    models = [
        fit_language_model(training_df, sample_documents=8, excerpt_chars=100)
        for training_df in (
            make_df(spark, "text string, lang string", training_rows),
            make_df(
                spark,
                "text string, lang string",
                training_rows[::-1] + training_rows[:1] * 500,
            ).repartition(5),
        )
    ]
    assert models[0] == models[1]
    assert all(
        100 < len(dictionary.decode()) <= 8 * 101
        for dictionary in models[0].dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_model(
            make_df(spark, "text string, lang string", training_rows), max_languages=3
        )


def test_handles_empty_input_and_single_language_model(spark, model):
    empty_df = make_df(spark, "text string, lang string", [])
    assert predict_languages(spark, fit_language_model(empty_df), ENGLISH) == [
        ("und", 0.0, True)
    ]
    assert collect_sorted_rows(identify_languages(empty_df, model)) == []
    english_only_model = LanguageModel({"en": model.dictionaries["en"]}, min_margin=0.1)
    assert [
        (lang, rejected)
        for lang, _, rejected in predict_languages(
            spark, english_only_model, ENGLISH, GERMAN
        )
    ] == [
        ("en", False),
        ("en", True),
    ]


def test_drop_unidentified_preserves_duplicates_and_conflicting_columns(spark, model):
    rows = [
        (ENGLISH, "mine", True),
        (ENGLISH, "mine", True),
        ("?", "mine", False),
        (None, None, None),
    ]
    docs_df = make_df(spark, "text string, score string, rejected boolean", rows)
    assert collect_sorted_rows(drop_unidentified(docs_df, model)) == rows[:2]
    assert identify_languages(docs_df, model).columns == [
        "text",
        "score",
        "rejected",
        "lang_pred",
    ]
