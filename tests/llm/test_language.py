"""Tests for language identification, using held-out accuracy and mixed-language texts with known proportions."""

import pytest

from cabinmart.llm.corpus import read_table
from cabinmart.llm.language import (
    filter_by_language,
    detect_language,
    train_language_model,
)
from cabinmart.llm.queries import document_languages
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpora import SYLLABLES, make_documents_df, generate_text

UNSEEN_LANGUAGE_TEXT = "это предложение написано совсем на другом языке " * 20


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 500, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 104)
    ]
    return train_language_model(
        make_documents_df(
            spark, [*rows, (1, UNSEEN_LANGUAGE_TEXT, None), (2, None, "xx")]
        )
    )


def test_predicts_labels_of_held_out_documents(spark, medium_dir):
    labels = collect_by_key(
        read_table(spark, medium_dir, "documents"), "doc_id", "lang"
    )
    rows = document_languages(spark, medium_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]

    assert len(rows) == len(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) / len(is_correct) > 0.97


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [{"en": 300}, {"de": 300, "fr": 100}, {"en": 250, "de": 100, "fr": 100}]
    doc_parts = [
        {lang: generate_text(7, num_words, lang) for lang, num_words in mixture.items()}
        for mixture in mixtures
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, " ".join(texts.values())) for doc_id, texts in enumerate(doc_parts)],
    )
    predictions = collect_by_key(docs, "doc_id", detect_language(model))

    for doc_id, texts in enumerate(doc_parts):
        byte_counts = {lang: len(text.encode()) for lang, text in texts.items()}
        assert predictions[doc_id].lang == max(byte_counts, key=byte_counts.get)
        proportions = {
            lang: count / sum(byte_counts.values())
            for lang, count in byte_counts.items()
        }
        assert predictions[doc_id].mixture == pytest.approx(proportions, abs=0.03)


def test_single_loanword_is_not_detected_as_second_language(spark, model):
    docs = make_documents_df(
        spark, [(1, f"{generate_text(1, 150)} schung {generate_text(2, 150)}")]
    )

    assert docs.select(detect_language(model)).first()[0].mixture == {"en": 1.0}


def test_rejects_texts_without_letters_or_in_unseen_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀 —",
        UNSEEN_LANGUAGE_TEXT,
        generate_text(1, 3),
        generate_text(1, 80, "fr"),
    ]
    docs = make_documents_df(spark, enumerate(texts))
    predictions = collect_by_key(docs, "doc_id", detect_language(model))

    assert model.languages == ["de", "en", "fr"]
    assert [tuple(predictions[doc_id]) for doc_id in range(3)] == [("und", 0.0, {})] * 3
    assert predictions[3].lang in model.languages and predictions[3].score == 0
    assert set(collect_by_key(filter_by_language(docs, model), "doc_id", "text")) == {
        4,
        5,
    }
    assert set(
        collect_by_key(filter_by_language(docs, model, ["fr"]), "doc_id", "text")
    ) == {5}


def test_edge_case_prose_rows_pass_through_unchanged(odd_docs, model):
    is_prose = "text LIKE '%.'"

    assert_same_rows(
        filter_by_language(odd_docs, model).where(is_prose), odd_docs.where(is_prose)
    )


def test_untrained_model_rejects_only_texts_without_letters(odd_docs, no_docs):
    untrained_model = train_language_model(no_docs)

    assert {
        row[0].lang
        for row in odd_docs.select(detect_language(untrained_model)).collect()
    } == {"und"}
    assert filter_by_language(odd_docs, untrained_model).count() == odd_docs.count() - 3
    assert filter_by_language(no_docs, untrained_model).collect() == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_documents_df(spark, [(1, "a", lang) for lang in SYLLABLES]),
            max_languages=2,
        )
