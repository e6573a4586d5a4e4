"""Tests for the string kernel against exact n-gram sets, and for classifier accuracy on held-out texts."""

import random
import string

import numpy as np
import pytest

from evenkeel.llm import jobs
from evenkeel.llm.language_id import (
    SpectrumKernel,
    fit_language_classifier,
    identify_languages,
    filter_identified_languages,
)
from evenkeel.operators.columns import small_frame
from tests.llm import samples
from tests.llm.samples import SYLLABLES, generate_text
from tests.support import row_multiset, get_physical_plan


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 20
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    return small_frame(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def classifier(labelled):
    return fit_language_classifier(labelled, sample_size=90, landmarks=45)


def test_feature_dot_products_count_shared_ngrams():
    kernel = SpectrumKernel(hash_bits=22)
    texts = ["Banana, band!", "an  ANAGRAM 42 été", "x"]
    features = kernel.presence(
        [window for text in texts for window in kernel.windows(text)]
    )
    normalized_texts = [" banana band ", " an anagram été ", " x "]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in normalized_texts
    ]
    assert (features @ features.T).tolist() == [
        [len(left & right) for right in ngrams] for left in ngrams
    ]


@pytest.mark.parametrize("words", [4, 60, 5000])
def test_classifies_unseen_texts_of_any_length_including_rare_languages(
    classifier, words
):
    langs = [*SYLLABLES] * 10
    predictions = list(
        classifier.predict(
            [
                generate_text(f"new {seed}", words, lang)
                for seed, lang in enumerate(langs)
            ]
        )
    )
    assert [lang for lang, _ in predictions] == langs and all(
        0.3 < score <= 1 for _, score in predictions
    )


def test_mixed_text_gets_majority_language_with_lower_score(classifier):
    ((lang, score),) = classifier.predict(
        [f"{generate_text(1, 4000, 'aa')} {generate_text(2, 6000, 'cc')}"]
    )
    assert lang == "cc" and 0.5 < score < 0.8


def test_predictions_are_independent_of_batching(classifier):
    texts = [
        generate_text(seed, 5 + 40 * seed) + generate_text(seed, 30 * seed, "bb")
        for seed in range(30)
    ]
    assert list(classifier.predict(texts)) == [
        next(classifier.predict([text])) for text in texts
    ]


def test_model_is_independent_of_partitioning(labelled, classifier):
    refitted = fit_language_classifier(
        labelled.repartition(5), sample_size=90, landmarks=45
    )
    assert np.array_equal(refitted.weights, classifier.weights)


def test_filters_out_unknown_languages_in_one_udf_pass(documents, classifier):
    texts = [
        generate_text("a", 30),
        generate_text("b", 3, "cc"),
        None,
        "",
        "123 -- 456",
        "совсем другой язык " * 20,
    ]
    texts.append(
        "".join(random.Random(0).choices(string.ascii_lowercase + "    ", k=2000))
    )
    filtered_df = filter_identified_languages(
        samples.with_clashing_columns(documents(texts).repartition(2), "score"),
        classifier,
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert row_multiset(filtered_df.select("doc_id", "score")) == {
        (0, "score"): 1,
        (1, "score"): 1,
    }


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    docs_df = samples.with_clashing_columns(
        odd_documents, "score", "lang_pred", "window", "draw", "turn"
    )
    rows = identify_languages(docs_df, fit_language_classifier(docs_df)).collect()
    assert [
        row.lang_pred for row in rows
    ] == "aa aa aa und und und aa bb bb cc und".split()
    assert samples.keeps_clashing_columns(rows) and all(
        (row.score == 0) == (row.lang_pred == "und") for row in rows
    )


def test_untrained_classifier_predicts_und_and_drops_only_texts_without_letters(
    odd_documents,
):
    untrained = fit_language_classifier(odd_documents.limit(0))
    assert row_multiset(
        identify_languages(odd_documents, untrained).select("lang_pred", "score")
    ) == {("und", 0.0): 11}
    assert filter_identified_languages(odd_documents, untrained).count() == 7
    assert identify_languages(odd_documents.limit(0), untrained).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, given_dir):
    predictions_df = jobs.document_languages(spark, given_dir).filter("held_out")
    rows = predictions_df.join(
        jobs.read_table(spark, given_dir, "documents"), "doc_id"
    )["lang", "lang_pred"].collect()
    assert (
        len(rows) > 200
        and sum(lang == lang_pred for lang, lang_pred in rows) / len(rows) >= 0.97
    )
