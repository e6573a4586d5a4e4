"""Tests for scratch space, journals and versioned tables."""

import os
from functools import partial
from types import SimpleNamespace

import pytest

from evenkeel.errors import InputError
from evenkeel.jobs.concurrency import run_concurrently
from evenkeel.sources import files, scratch, versioned
from evenkeel.sources.versioned import VersionedTable
from tests.support import row_multiset, session_settings, stopping


@pytest.fixture
def scratch_names(spark, tmp_path):
    """Set up an isolated scratch space and yield a function listing its directory name prefixes."""
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield lambda: sorted(
                path.name.split("-")[0] for path in tmp_path.glob("evenkeel/*/*")
            )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark, scratch_names):
    df = spark.range(3)
    earlier_df = scratch.materialize(df, "earlier")
    with scratch.tidy_scratch():
        scratch.materialize(df, "outer")
        with scratch.tidy_scratch():
            run_concurrently(spark, [partial(scratch.materialize, earlier_df, "inner")])
            df.write.parquet(scratch.new_results_folder(spark, "result"))
            assert scratch_names() == ["earlier", "inner", "outer", "result"]
        assert scratch_names() == ["earlier", "outer", "result"]
    assert scratch_names() == ["earlier", "result"] and earlier_df.count() == 3


def test_results_can_be_written_outside_scratch_space(spark, scratch_names, tmp_path):
    with session_settings(
        spark, {scratch.RESULTS_DIR_CONF: str(tmp_path / "delivered")}
    ), scratch.tidy_scratch():
        scratch.materialize(spark.range(3), "step").write.parquet(
            scratch.new_results_folder(spark, "result")
        )
        assert scratch_names() == ["step"]
    (result_dir,) = (tmp_path / "delivered").iterdir()
    assert scratch_names() == [] and spark.read.parquet(str(result_dir)).count() == 3


def test_scratch_scope_removes_intermediate_tables_on_error(spark, scratch_names):
    with pytest.raises(InputError), scratch.tidy_scratch():
        scratch.materialize(spark.range(3), "doomed")
        raise InputError
    assert scratch_names() == []


def test_scratch_root_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_child_path_prevents_traversal_and_collisions():
    names = [
        "sales",
        "Sales",
        "sales ",
        "..",
        "../sales",
        "/",
        "",
        "*",
        "_hidden",
        "é",
        "x" * 500,
    ]
    paths = {files.child_path("/out", name) for name in names}
    assert len({path.lower() for path in paths}) == len(names)
    assert {os.path.dirname(os.path.normpath(path)) for path in paths} == {"/out"}


def test_journal_returns_latest_complete_record(spark, tmp_path):
    journal = files.Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for number in range(11):
        journal.append({"number": number})
    (tmp_path / "_draft-of-a-stopped-run").write_text('{"numb')
    assert files.Journal(spark, str(tmp_path)).latest() == {"number": 10}


@pytest.fixture
def table(spark, frame, output):
    table = VersionedTable(spark, output, "load")
    table.replace_partitions(
        frame([(1, "a/1"), (2, "b*"), (3, None)], "id int, load string")
    )
    return table


def test_reader_keeps_snapshot_when_partitions_are_replaced_and_dropped(frame, table):
    snapshot_df = table.read()
    table.replace_partitions(frame([(4, "a/1")], "id int, load string"), ["b*"])
    assert row_multiset(table.read()) == {(4, "a/1"): 1, (3, None): 1}
    assert row_multiset(table.read(["a/1", "b*"])) == {(4, "a/1"): 1}
    assert row_multiset(snapshot_df) == {(1, "a/1"): 1, (2, "b*"): 1, (3, None): 1}
    assert len(table.unused_folders()) == 2


def test_uncommitted_write_is_not_visible(frame, table):
    original_rows = row_multiset(table.read())
    with stopping(files.Journal, "append"):
        table.replace_partitions(frame([(4, "a/1"), (5, "c")], "id int, load string"))
    assert row_multiset(table.read()) == original_rows


def test_replace_partitions_rejects_schema_mismatch(frame, table):
    with pytest.raises(InputError, match="columns"):
        table.replace_partitions(frame([("4", "c")], "id string, load string"))


def test_read_fails_when_table_has_no_versions(spark, output):
    with pytest.raises(InputError, match="no version"):
        VersionedTable(spark, output, "load").read()


@pytest.mark.parametrize("records", [1, 2, 1023, 1024, 3000])
def test_journal_finds_latest_record_with_few_existence_checks(
    spark, tmp_path, monkeypatch, records
):
    for number in range(1, records + 1):
        (tmp_path / f"{number:08d}.json").write_text(f'{{"number": {number}}}')
    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(files, "list_names")
    assert (
        files.Journal(spark, str(tmp_path)).latest() == {"number": records}
        and len(exists_calls) < 25
    )


def test_compaction_merges_only_small_folders_of_similar_size(
    spark, output, monkeypatch
):
    table = VersionedTable(spark, output, "load")
    for row_count in (50_000, 1, 1):
        table.append(
            spark.range(0, row_count, 1, 1).selectExpr(
                "'01' AS load", "xxhash64(id) AS value"
            )
        )
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "SETTLED_BYTES", 1)
        table.compact(2)
    assert table.unused_folders() == []
    table.compact(2)
    assert (
        len(table.unused_folders()) == len(table.read().inputFiles()) == 2
        and table.read().count() == 50_002
    )


def test_append_supports_manifest_with_one_folder_per_partition(spark, frame, output):
    df = frame([("01", 1)], "load string, value int")
    df.write.parquet(f"{output}/data/write_id=w0", partitionBy="load")
    manifest = {
        "schema": df.schema.jsonValue(),
        "partitions": {"01": "write_id=w0/load=01"},
    }
    files.Journal(spark, f"{output}/versions").append(manifest)
    table = VersionedTable(spark, output, "load")
    table.append(df)
    assert row_multiset(table.read()) == {("01", 1): 2}
