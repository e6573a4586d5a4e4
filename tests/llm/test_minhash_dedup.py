"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import jobs, minhash_dedup
from evenkeel.llm.lsh_forest import LshForest
from evenkeel.llm.minhash_dedup import drop_near_duplicates, find_near_duplicate_groups
from evenkeel.llm.prefix_filter import find_cross_component_candidates
from evenkeel.llm.words import hashed_shingle_sets, word_shingles
from evenkeel.sources.scratch import materialize
from tests.llm import samples
from tests.llm.samples import (
    replace_words,
    jaccard,
    min_connected_nodes,
    generate_text,
    shingles_of,
)
from tests.support import assert_matches_sql


def brute_force_dedup(texts):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    ]
    component_ids = min_connected_nodes(range(len(shingle_sets)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in component_ids
    ]


def numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40), max_size=5))
def test_hashed_and_word_shingles_match_reference(texts):
    expected = list(map(shingles_of, texts))
    assert [
        len(hashes)
        for hashes in hashed_shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    ] == list(map(len, expected))
    actual = [
        {
            tuple(map(bytes.decode, shingle))
            for shingle in word_shingles(text.encode(), 5)
        }
        for text in texts
    ]
    assert actual == expected


def test_groups_match_brute_force_on_adversarial_clusters(documents):
    passage = generate_text("passage", 70)
    chain = [generate_text("chain", 120)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 3, step))
    texts = [
        *chain,
        *(replace_words(generate_text("tight", 300), 1, seed) for seed in range(150)),
        *(
            replace_words(generate_text("star", 120), 3 * (seed != 70), seed)
            for seed in range(100)
        ),
        *(
            replace_words(generate_text("no original", 100), 2, seed)
            for seed in range(100)
        ),
        *(f"{passage} {generate_text(seed, 3 + seed // 3)}" for seed in range(150)),
        *(numbered_words("tie", count) for count in (34, 44)),
        *(numbered_words("short of a tie", count) for count in (19, 26)),
        *["Two WORDS", "two\twords\n", "two words more", "É", "é", "", "", None],
    ]
    random.Random(0).shuffle(texts)
    assert sorted(
        find_near_duplicate_groups(documents(texts)).collect()
    ) == brute_force_dedup(texts)


def test_candidate_count_is_linear_in_cluster_size(documents):
    forest, cluster_size = LshForest(trees=8), 1200
    cluster_df = documents(
        replace_words(generate_text("family", 80), 1, seed)
        for seed in range(cluster_size)
    )
    candidates = forest.search(materialize(forest.sign(cluster_df, 5), "signed"), 0.75)
    assert (
        cluster_size < candidates.pairs.count() < 40 * cluster_size
        and candidates.crowded.select("doc_id").distinct().count() > 0.99 * cluster_size
    )


def test_clusters_without_original_need_few_comparisons_per_document(
    documents, monkeypatch
):
    pair_counts = []
    original_confirm = minhash_dedup._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(minhash_dedup, "_confirmed", count_and_confirm)
    single_edit_texts = [
        replace_words(generate_text("scattered", 150), 1, seed) for seed in range(900)
    ]
    two_variant_texts = [
        f"{replace_words(generate_text('branches', 200), seed % 2 * 3, 1)} tail{seed}"
        for seed in range(600)
    ]
    assert (
        find_near_duplicate_groups(documents(single_edit_texts + two_variant_texts))
        .filter("kept")
        .count()
        == 2
    )
    assert sum(pair_counts) < 4 * 1500


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_prefix_filter_finds_all_similar_cross_component_pairs(frame, threshold):
    rng = random.Random(threshold)
    rows = [
        (doc_id, doc_id % 7, rng.sample(range(14), rng.randint(1, 12)))
        for doc_id in range(80)
    ]
    shingles_df = frame(rows, "doc_id long, component_id long, shingles array<long>")
    candidates = {
        tuple(sorted(pair))
        for pair in find_cross_component_candidates(shingles_df, threshold).collect()
    }
    cross_component_scores = {
        (a[0], b[0]): jaccard({*a[2]}, {*b[2]})
        for a, b in combinations(rows, 2)
        if a[1] != b[1]
    }
    assert (
        {
            pair
            for pair, similarity in cross_component_scores.items()
            if similarity >= threshold
        }
        <= candidates
        < cross_component_scores.keys()
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame, odd_documents):
    near_duplicate_df = frame(
        [(9, replace_words(samples.LONG_TEXT, 50, 0), None, None, None)],
        samples.DOCUMENT_SCHEMA,
    )
    docs_df = samples.with_clashing_columns(
        odd_documents.union(near_duplicate_df), "kept", "component_id"
    )
    groups = find_near_duplicate_groups(docs_df).collect()
    expected = {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 9: 6, None: None}
    assert (
        len(groups) == 12
        and {row.doc_id: row.component_id for row in groups} == expected
    )
    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [0, 0, 1, 3, 4, 5, 6, 7]
    assert samples.keeps_clashing_columns(deduped_rows) and {
        row.kept for row in deduped_rows
    } == {"kept"}


def test_handles_empty_input(odd_documents):
    assert drop_near_duplicates(odd_documents.limit(0)).isEmpty()


def test_groups_match_sql_on_sample_corpus(spark, given_dir):
    groups_df = jobs.document_duplicates(spark, given_dir)
    assert_matches_sql(
        groups_df, samples.connect_duckdb(given_dir), jobs.DUPLICATE_GROUPS_SQL
    )
