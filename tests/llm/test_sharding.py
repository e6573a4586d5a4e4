"""Test hash-tree shard assignment: balance, rebalancing, slot numbering and file layout."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm import jobs
from evenkeel.llm.sharding import ShardTree, shard_documents, write_shards
from tests.llm.samples import (
    keeps_clashing_columns,
    has_no_python_operators,
    with_clashing_columns,
)
from tests.support import row_multiset, data_files, get_physical_plan

TREE = ShardTree.even(2, 2, 2)
NUM_DOCUMENTS = 24_000


def places(spark, *trees):
    return (
        spark.range(NUM_DOCUMENTS)
        .select(
            *(tree.place(F.col("id")).alias(f"t{i}") for i, tree in enumerate(trees))
        )
        .collect()
    )


def find_reassignments(spark, updated_tree):
    return [(old, new) for old, new in places(spark, TREE, updated_tree) if old != new]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {
        ("eu", "a", 0): 1,
        ("eu", "a", 1): 3,
        ("eu", "b", 2): 2,
        ("us", "a", 3): 4,
        ("us", "b", 4): 0,
    }
    counts = Counter(
        tuple(assignment)
        for (assignment,) in places(spark, ShardTree.of_shards(weights))
    )
    assert counts == {
        path: pytest.approx(NUM_DOCUMENTS * weight / 10, rel=0.06)
        for path, weight in weights.items()
        if weight
    }


def test_adding_shard_in_new_region_rebalances_from_all_shards_to_new_shard_only(spark):
    reassignments = find_reassignments(spark, TREE.with_shard("region-2", "rack-0"))
    assert {new.shard for _, new in reassignments} == {8} and {
        old.shard for old, _ in reassignments
    } == set(range(8))
    assert len(reassignments) == pytest.approx(NUM_DOCUMENTS / 9, rel=0.06)


def test_adding_shard_to_existing_rack_rebalances_only_that_rack(spark):
    reassignments = find_reassignments(spark, TREE.with_shard("region-1", "rack-0"))
    assert {(old.shard, new.shard) for old, new in reassignments} == {(4, 8), (5, 8)}


def test_draining_rack_reassigns_only_its_documents_within_same_region(spark):
    reassignments = find_reassignments(
        spark, TREE.reweighted(("region-0", "rack-1"), 0)
    )
    assert {(old.shard, new.shard) for old, new in reassignments} == {
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    baseline_rows, repartitioned_rows = (
        shard_documents(
            session.range(0, 2000, 1, num_partitions).selectExpr(
                "id AS doc_id", "'same' AS text"
            ),
            TREE,
        ).collect()
        for session, num_partitions in ((spark, 1), (other_session, 5))
    )
    assert_contiguous_slots(baseline_rows)
    assert sorted(baseline_rows) == sorted(repartitioned_rows)


def test_handles_edge_case_rows_and_column_name_collisions(odd_documents):
    sharded_df = shard_documents(
        with_clashing_columns(odd_documents, "shard", "SLOT", "region"), TREE
    )
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert keeps_clashing_columns(rows) and row_multiset(
        sharded_df.select(odd_documents.columns)
    ) == row_multiset(odd_documents)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert shard_documents(odd_documents.limit(0), TREE).isEmpty()


def test_files_are_partitioned_by_shard_and_sorted_by_slot(spark, documents, output):
    docs_df = documents(map(str, range(300)))
    write_shards(docs_df, TREE, output)
    expected_df = shard_documents(docs_df, TREE)
    assert row_multiset(
        spark.read.parquet(output).select(expected_df.columns)
    ) == row_multiset(expected_df)
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist() for path in data_files(output)
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)


@pytest.mark.parametrize(
    "shards",
    [{}, {("a", "b", 0): 0}, {("a", "b", 0): -1}, {("a", "b", 0): 1, ("a", "c", 0): 1}],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(InputError):
        ShardTree.of_shards(shards)


def test_builds_corpus_shard_manifest(spark, given_dir):
    manifest_df = jobs.document_shards(spark, given_dir)
    rows = manifest_df.collect()
    text_by_id = dict(
        jobs.read_table(spark, given_dir, "documents")["doc_id", "text"].collect()
    )
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in text_by_id.items()
    }
    assert {row.shard for row in rows} == set(range(16)) and all(
        row.grown_shard in (row.shard, 16) for row in rows
    )
    assert has_no_python_operators(
        get_physical_plan(manifest_df)
    ) and "SinglePartition" not in get_physical_plan(manifest_df)
