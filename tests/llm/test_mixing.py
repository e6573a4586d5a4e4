"""Tests for source mixing by Poisson resampling: the inverse CDF, source proportions and output order."""

import math
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm import jobs
from evenkeel.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tests.llm.samples import (
    keeps_clashing_columns,
    has_no_python_operators,
    with_clashing_columns,
)
from tests.support import row_multiset, get_physical_plan, without_broadcast


def make_skewed_documents(spark, partitions=2):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 10000 THEN 'books' END AS source"
    )
    return spark.range(0, 10_250, 1, partitions).selectExpr(
        "id AS doc_id", "'abc' AS text", source_expr
    )


def quantile(probability, mean):
    if not mean:
        return 0
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in range(10_000)
    )
    return next(
        count for count, cdf in enumerate(accumulate(pmf)) if cdf >= probability
    )


def test_poisson_quantile_matches_reference_for_small_and_large_means(frame):
    cases = list(
        product(
            [1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999], [0.0, 0.001, 1.0, 7.5, 90.0, 5000.0]
        )
    )
    quantiles_df = frame(cases, "p double, mean double").withColumn(
        "count", poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert row_multiset(quantiles_df) == Counter(
        (*case, quantile(*case)) for case in cases
    )


def test_source_proportions_match_weights_with_poisson_copy_counts(spark):
    rows = mix_sources(
        make_skewed_documents(spark),
        {"web": 5, "books": 3, None: 2, "absent": 9},
        epochs=2,
    ).collect()
    expected = {"web": 10_250, "books": 6150, None: 4100}
    assert Counter(row.source for row in rows) == {
        name: pytest.approx(n, rel=0.04) for name, n in expected.items()
    }
    copy_counts = Counter(row.doc_id for row in rows)
    assert sum(
        (copy_counts[doc_id] - 6.15) ** 2 for doc_id in range(9000, 10_000)
    ) / 1000 == pytest.approx(6.15, rel=0.15)
    assert {(row.doc_id, row.copy_no) for row in rows} == {
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }


def test_weights_are_byte_based_and_temperature_downweights_large_sources(frame):
    docs_df = frame(
        [("x" * 899, "web"), ("é" * 49, "books"), (None, "books")],
        "text string, source string",
    )
    rates = {
        source: stats
        for source, *stats in compute_repetition_rates(docs_df, temperature=2).collect()
    }
    assert rates == {
        "web": pytest.approx([900, 0.75, 750 / 900]),
        "books": pytest.approx([100, 0.25, 2.5]),
    }


def test_output_order_is_random_and_depends_only_on_seed(spark):
    rows = mix_sources(make_skewed_documents(spark)).collect()
    assert sum(a.doc_id < b.doc_id for a, b in pairwise(rows)) == pytest.approx(
        len(rows) / 2, rel=0.03
    )
    assert sum(a.doc_id == b.doc_id for a, b in pairwise(rows)) < 10
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    with without_broadcast(other_session):
        assert (
            mix_sources(make_skewed_documents(other_session, partitions=5)).collect()
            == rows
        )
    assert mix_sources(make_skewed_documents(spark), seed=1).take(5) != rows[:5]


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    docs_df = with_clashing_columns(odd_documents, "rate", "copy_no")
    rows = mix_sources(docs_df, {"web": 1, None: 1}, epochs=0.1).collect()
    assert keeps_clashing_columns(rows) and all(row.rate > 1 for row in rows)
    assert {tuple(row[:5]) for row in rows} == {
        row for row in row_multiset(odd_documents) if row[3] != "books"
    }
    mixed_df = mix_sources(docs_df, temperature=1, epochs=12, report=False)
    assert (
        mixed_df.columns == docs_df.columns
        and row_multiset(mixed_df).keys() == row_multiset(docs_df).keys()
    )


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(
    odd_documents,
):
    assert (
        mix_sources(odd_documents.limit(0)).isEmpty()
        and mix_sources(odd_documents, {}).isEmpty()
    )
    with pytest.raises(InputError):
        mix_sources(odd_documents, {"web": -1})


def test_mixes_sample_corpus_without_python_operators(spark, given_dir):
    mixed_df = jobs.training_mix(spark, given_dir)
    assert len(mixed_df.collect()) == pytest.approx(
        1000, rel=0.15
    ) and has_no_python_operators(get_physical_plan(mixed_df))
