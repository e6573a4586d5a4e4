"""Test finding and reading the latest partition of catalog tables."""

import pytest

from evenkeel.errors import InputError, NoPartitionError
from evenkeel.sources.catalog import Database, latest_slice
from tests import shops
from tests.support import row_multiset, get_physical_plan


def test_latest_partition_compares_integers_numerically_and_ignores_nulls(frame, place):
    events_df = frame(
        [(1, 2025, 9), (2, 2025, 10), (3, 2026, None), (4, None, 12)],
        "id int, yr int, mon int",
    )
    place.save(events_df, "events", ["yr", "mon"])
    assert place.database.partition_columns("events") == ["yr", "mon"]
    assert row_multiset(place.database.read_latest("events")) == {(2, 2025, 10): 1}
    assert (
        place.database.latest_partition("events")
        == latest_slice(events_df, ["yr", "mon"]).partition
    )


@pytest.mark.parametrize("latest", ["x=y/z", "x+y: 100%3A", "zöne's"])
def test_read_latest_handles_escaped_partition_values(frame, place, latest):
    place.save(
        frame([(1, "a"), (2, latest)], "id int, feed string"), "events", ["feed"]
    )
    assert row_multiset(place.database.read_latest("events")) == {(2, latest): 1}


def test_read_latest_prunes_partitions_and_columns(shop):
    plan = get_physical_plan(shop.read_latest(shops.SALES_TABLE, ["ITEM"]))
    assert "= 10)], PushedFilters" in plan and "ReadSchema: struct<item:string>" in plan


def test_read_latest_returns_all_rows_of_unpartitioned_table(shop):
    assert shop.read_latest("dim_item").count() == len(shops.ITEM_ROWS)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_read_latest_raises_and_latest_slice_is_empty_without_valid_partition(
    frame, place, rows
):
    place.save(frame(rows, "id int, day int"), "events", ["day"])
    with pytest.raises(NoPartitionError, match="events"):
        place.database.read_latest("events")
    partition, latest_df = place.database.latest_slice("events")
    assert partition is None and latest_df.isEmpty()


def test_errors_identify_missing_tables_and_columns(shop):
    assert "dim_item" in shop and "dim_lane" not in shop and "no such`name" not in shop
    with pytest.raises(InputError, match="no table dim_lane"):
        shop.read_latest("dim_lane")
    with pytest.raises(InputError, match="no table dim_lane"):
        shop.latest_slice("dim_lane")
    with pytest.raises(InputError, match="no column colour"):
        shop.read_latest("dim_item", ["item", "colour"])


def test_from_folder_registers_parquet_tables(spark, frame, tmp_path):
    df = frame([(1, 9), (2, 10)], "id int, day int")
    df.write.parquet(str(tmp_path / "events"), partitionBy="day")
    df.write.parquet(str(tmp_path / "days.parquet"))
    (tmp_path / "notes.txt").write_text("not a table")
    database = Database.from_folder(spark, "lake", str(tmp_path))
    assert row_multiset(database.read_latest("events")) == {
        (2, 10): 1
    } and row_multiset(database.read_latest("days")) == row_multiset(df)
    with pytest.raises(InputError, match="no table in"):
        Database.from_folder(spark, "pond", str(tmp_path / "nowhere"))


def test_save_overwrites_existing_data_and_schema(frame, place):
    place.save(frame([(1, 1), (2, 2)], "id int, day int"), "events", ["day"])
    assert row_multiset(
        place.save(frame([("a", 1)], "name string, day int"), "events", ["day"])
    ) == {("a", 1): 1}
    assert place.database.latest_partition("events") == {"day": "1"}
