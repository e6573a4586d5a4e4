"""Tests that streaming output is the same regardless of how files arrive or when a query is interrupted."""

from collections import Counter
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.errors import InputError
from evenkeel.jobs.concurrency import run_concurrently
from evenkeel.operators import summaries
from evenkeel.operators.lookups import Lookup
from evenkeel.sources.files import Journal, list_names
from evenkeel.sources.scratch import scratch_root
from evenkeel.streaming.enrich import CombinationStream, EnrichStream
from evenkeel.streaming.monitors import HotKeyStream, ProfileStream
from evenkeel.streaming.runner import read_file_stream
from tests import brute_force
from tests.support import row_multiset, session_settings, stopping

PRICE_LOOKUP = Lookup("dim_item", "item", "item", ["price"])


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes one Parquet file of items to the ``sales`` stream's source directory."""
    file_ids = count()

    def write_input_file(load, items, day=1):
        columns = {
            "load": [load] * len(items),
            "item": pa.array(items, pa.string()),
            "sold_at": [datetime(2025, 12, day, 23, 59)] * len(items),
        }
        pq.write_table(
            pa.table(columns), tmp_path / "arrivals" / f"{next(file_ids)}.parquet"
        )

    return write_input_file


@pytest.fixture
def sales(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    return read_file_stream(
        spark,
        str(tmp_path / "arrivals"),
        "load string, item string, sold_at timestamp_ntz",
        1,
    )


def catch_up(stream):
    stream.start().awaitTermination()
    return stream.read()


def fail_before_commit(stream):
    """Write the stream's next micro-batch, then fail before Spark commits it to the checkpoint."""
    original_write_batch = type(stream).write_batch

    def write_and_fail(*args):
        original_write_batch(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(type(stream), "write_batch", write_and_fail)
        catch_up(stream)


def test_enriched_rows_are_appended_exactly_once(shop, sales, arrive, output):
    stream = EnrichStream(
        sales, [PRICE_LOOKUP], shop, "load", output, keep=["load", "item"]
    )
    assert stream.read().isEmpty()
    arrive("01", ["pen", "pen"])
    assert row_multiset(catch_up(stream)) == {("01", "pen", 2): 2}
    arrive("01", ["ink"])
    fail_before_commit(stream)
    arrive("02", [None])
    expected = [
        ("01", "pen", 2),
        ("01", "pen", 2),
        ("01", "ink", 5),
        ("01", "ink", 6),
        ("02", None, None),
    ]
    assert row_multiset(catch_up(stream)) == Counter(expected)


def test_small_enriched_batches_are_compacted_without_data_loss_on_interruption(
    shop, frame, sales, output
):
    stream = EnrichStream(
        sales,
        [PRICE_LOOKUP],
        shop,
        "load",
        output,
        keep=["load", "item"],
        parts_per_merge=3,
    )
    batch_df = frame([("01", "pen"), (None, "pen")], "load string, item string")
    for batch_id in range(2):
        stream.write_batch(batch_df, batch_id)
    snapshot_df = stream.read()
    with stopping(
        Journal, "append", when=lambda journal, version: len(version["parts"]) == 2
    ):
        stream.write_batch(batch_df, 2)
    expected = {("01", "pen", 2): 3, (None, "pen", 2): 3}
    assert (
        row_multiset(stream.read()) == expected and len(stream.read().inputFiles()) == 6
    )
    stream.write_batch(batch_df, 2)
    assert (
        row_multiset(stream.read()) == expected and len(stream.read().inputFiles()) == 2
    )
    assert snapshot_df.count() == 4 and len(stream.table().unused_folders()) == 8


def test_stream_rejects_unversioned_table_in_output_path(shop, frame, sales, output):
    frame([("01", "pen")], "load string, item string").write.parquet(
        f"{output}/table", partitionBy="load"
    )
    with pytest.raises(InputError, match="without versions"):
        EnrichStream(sales, [PRICE_LOOKUP], shop, "load", output).start()


def test_key_combination_is_added_exactly_once(shop, sales, arrive, output):
    stream = CombinationStream(sales, ["item"], [PRICE_LOOKUP], shop, output)
    arrive("01", ["pen", None])
    catch_up(stream)
    arrive("02", ["pen", "ink", "MISSING"])
    fail_before_commit(stream)
    arrive("03", ["ink"])
    assert row_multiset(catch_up(stream)) == Counter(
        [("pen", 2), ("MISSING", None), ("ink", 5), ("ink", 6)]
    )


def test_key_combinations_are_compacted_across_batches(shop, frame, sales, output):
    stream = CombinationStream(sales, ["item"], [PRICE_LOOKUP], shop, output)
    for batch_id in range(6):
        stream.write_batch(
            frame([("pen",), (f"new {batch_id}",)], "item string"), batch_id
        )
    assert stream.read().count() == 7 and len(stream.read().inputFiles()) == 2


def test_single_load_is_summarized_across_multiple_tasks(spark):
    load_df = spark.range(0, 400, 1, 16).selectExpr(
        "'01' AS load", "string(id) AS item"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            summaries.partial_summaries(load_df, ["item"], ["load"])
            .selectExpr("spark_partition_id()", "n")
            .collect()
        )
    assert len({partition_id for partition_id, _ in partition_counts}) > 3 and {
        n for _, n in partition_counts
    } == {25}


def test_running_profile_counts_every_row_exactly_once(sales, arrive, output):
    stream = ProfileStream(sales, ["item"], "load", output)
    assert stream.read().isEmpty()
    arrive("01", ["pen", None])
    assert row_multiset(catch_up(stream).select("load", "n")) == {("01", 2): 1}
    arrive("01", ["pen"])
    fail_before_commit(stream)
    arrive("02", ["ink"])
    expected = [
        ("01", 3, 1, brute_force.code("pen")),
        ("02", 1, 0, brute_force.code("ink")),
    ]
    assert row_multiset(
        catch_up(stream).select("load", "n", "null_count", "p50")
    ) == Counter(expected)


def test_key_is_hot_only_while_daily_share_meets_threshold(
    spark, sales, arrive, output
):
    initial_scratch_entries = list_names(spark, scratch_root(spark))
    stream = HotKeyStream(sales, ["item"], "sold_at", output, hot_percent=50)
    dec_1 = date(2025, 12, 1)
    dec_9 = date(2025, 12, 9)
    arrive("01", ["pen", "pen", "ink"])
    assert row_multiset(catch_up(stream)) == {(dec_1, "item", "pen", 2, 3): 1}
    arrive("01", ["cap", "pad"])
    fail_before_commit(stream)
    assert stream.read().isEmpty()

    arrive("09", [None], day=9)
    arrive("10", ["pen"])
    assert row_multiset(catch_up(stream)) == {
        (dec_1, "item", "pen", 3, 6): 1,
        (dec_9, "item", "MISSING", 1, 1): 1,
    }
    assert list_names(spark, scratch_root(spark)) == initial_scratch_entries


def test_concurrent_streams_use_isolated_spark_conf(
    spark, sales, arrive, output, monkeypatch
):
    original_conf = spark.conf.getAll
    confs = []
    start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: confs.append(spark.conf.getAll) or start(writer),
    )
    arrive("01", ["pen"])
    streams = [
        HotKeyStream(sales, ["item"], "sold_at", f"{output}/{n}", state_partitions=n)
        for n in (1, 2, 3)
    ]
    run_concurrently(spark, [partial(catch_up, stream) for stream in streams])
    assert [
        len(list(Path(stream.output).glob("checkpoint/state/0/*/1.changelog")))
        for stream in streams
    ] == [1, 2, 3]
    assert [*confs, spark.conf.getAll] == [original_conf] * 4


def test_stream_with_trigger_interval_stays_active(shop, sales, arrive, output):
    stream = CombinationStream(sales, ["item"], [PRICE_LOOKUP], shop, output)
    arrive("01", ["pen"])
    query = stream.start("200 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and row_multiset(stream.read()) == {("pen", 2): 1}
    finally:
        query.stop()


def test_invalid_stream_config_is_rejected_on_start(shop, sales, output):
    with pytest.raises(InputError, match="left or inner"):
        EnrichStream(
            sales,
            [Lookup("dim_item", "item", "item", how="full")],
            shop,
            "load",
            output,
        ).start()
    with pytest.raises(InputError, match="among the kept columns"):
        EnrichStream(sales, [PRICE_LOOKUP], shop, "load", output, keep=["item"]).start()
    with pytest.raises(InputError, match="write_id"):
        EnrichStream(
            sales.withColumnRenamed("sold_at", "write_id"),
            [PRICE_LOOKUP],
            shop,
            "load",
            output,
        ).start()
