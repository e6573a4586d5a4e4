"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from evenkeel.llm import jobs
from evenkeel.llm.lm_scoring import score_documents
from tests.llm import samples
from tests.llm.samples import generate_text, words_of
from tests.support import assert_matches_sql, assert_same_rows


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def log_score(text, counts, order, backoff=0.4):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return math.fsum(
        math.log10(score_ngram(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (3, 2), (5, 3)])
def test_leave_one_out_scores_match_reference_across_blocks_and_levels(
    documents, order, fan_out
):
    texts = [
        f"{generate_text(seed % 25, 12)} {generate_text(seed, seed)}"
        for seed in range(60)
    ] + ["KA", "ka ka ka ka ka ka ka"]
    counts = ngram_counts(texts, order)
    expected = [
        (n, log_score(text, counts - ngram_counts([text], order), order))
        for n, text in enumerate(texts)
    ]
    scores_df = score_documents(
        documents(texts), order=order, block_bytes=1000, fan_out=fan_out
    )
    assert_same_rows(scores_df.select("doc_id", "log10_score").collect(), expected)


def test_scores_against_separate_corpus_match_hand_computed_values(documents):
    scores_df = score_documents(
        documents(["a b c", "b d a new"]), corpus=documents(["a b c", "a b d", None])
    )
    fluent_score = math.log10(2 / 6 * 2 / 2 * 1 / 2)
    disfluent_score = math.log10(2 / 6 * 1 / 2 * 0.4**2 * 2 / 6 * 0.4**3 / 7)
    expected = [
        (0, 3, 0, 0, fluent_score, 10 ** (-fluent_score / 3)),
        (1, 4, 1, 5, disfluent_score, 10 ** (-disfluent_score / 4)),
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    rows = score_documents(
        samples.with_clashing_columns(odd_documents, "n", "bucket", "counts")
    ).collect()
    counts = ngram_counts([text for _, text, *_ in samples.EDGE_CASE_DOCUMENTS], 3)
    expected = [
        (doc_id, log_score(text, counts - ngram_counts([text], 3), 3))
        for doc_id, text, *_ in samples.EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, row.log10_score) for row in rows], expected)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in rows)


def test_handles_empty_input_null_text_and_empty_corpus(documents):
    assert score_documents(documents([])).isEmpty()
    assert score_documents(documents([None])).collect() == [(0, 0, 0, 0, 0.0, None)]
    assert score_documents(
        documents(["a"]), corpus=documents([])
    ).first().perplexity == pytest.approx(2.5)


def test_scores_match_sql_on_sample_corpus(spark, given_dir):
    assert_matches_sql(
        jobs.document_fluency(spark, given_dir),
        samples.connect_duckdb(given_dir),
        jobs.BACKOFF_SCORES_SQL,
    )
