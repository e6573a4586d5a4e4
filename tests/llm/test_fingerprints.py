"""Tests for fingerprint similarity estimates against the exact Jaccard similarity of shingle sets."""

from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.fingerprints import (
    Fingerprinter,
    to_hex,
    fingerprint_documents,
    estimate_jaccard,
)
from tests.llm import samples
from tests.llm.samples import (
    LONG_TEXT,
    replace_words,
    jaccard,
    generate_text,
    shingles_of,
)
from tests.support import get_physical_plan


def errors(frame, pairs, fingerprinter=Fingerprinter()):
    estimate = estimate_jaccard(
        fingerprinter.fingerprint(F.col("a")),
        fingerprinter.fingerprint(F.col("b")),
        fingerprinter.bits,
    )
    rows = frame(pairs, "a string, b string").withColumn("estimate", estimate).collect()
    assert all(0 <= row.estimate <= 1 for row in rows)
    return [
        row.estimate - jaccard(shingles_of(row.a), shingles_of(row.b)) for row in rows
    ]


@pytest.mark.parametrize("words", [8, 40, 1500])
def test_estimates_are_unbiased_regardless_of_empty_bins(frame, words):
    texts = [generate_text(seed, words) for seed in range(100)]
    estimate_errors = errors(
        frame,
        [
            (text, replace_words(text, 1 + seed * words // 900, seed))
            for seed, text in enumerate(texts)
        ],
    )
    assert abs(mean(estimate_errors)) < 0.012 and stdev(estimate_errors) < 0.04


@pytest.mark.parametrize("bits", [1, 2, 16])
def test_estimates_correct_for_hash_collisions_at_any_bit_width(frame, bits):
    pairs = [
        (generate_text(seed, 200), replace_words(generate_text(seed, 200), 20, seed))
        for seed in range(100)
    ]
    assert abs(mean(errors(frame, pairs, Fingerprinter(bits=bits)))) < 0.02


def test_distinct_single_shingle_texts_have_low_similarity(frame):
    assert max(errors(frame, [(f"word{i}", f"other{i}") for i in range(200)])) < 0.1


def test_long_texts_are_not_truncated(frame):
    (error,) = errors(
        frame,
        [(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(0, 30_000))],
    )
    assert abs(error) < 0.1


def test_ignores_case_and_whitespace(documents):
    texts = ["Un Été  de\tplus", "un été de plus\n", "un été de moins", None, "", " \n"]
    fingerprints = [
        row[0]
        for row in fingerprint_documents(documents(texts))
        .select(to_hex(F.col("fingerprint")))
        .collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        3,
        3,
    ]
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in fingerprints} == {128}


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    rows = fingerprint_documents(
        samples.with_clashing_columns(odd_documents, "fingerprint")
    ).collect()
    assert len(rows) == len(
        samples.EDGE_CASE_DOCUMENTS
    ) and samples.keeps_clashing_columns(rows)
    assert len({tuple(row.fingerprint) for row in rows}) == len(
        {frozenset(shingles_of(row.text)) for row in rows}
    )
    assert fingerprint_documents(odd_documents.limit(0)).isEmpty()


def test_plan_has_no_python_operators_or_shuffle(spark, given_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{given_dir}/documents.parquet"))
    )
    assert (
        samples.has_no_python_operators(plan)
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize(
    "options", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_fingerprinter_options(options):
    with pytest.raises(InputError):
        Fingerprinter(**options)
