from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    inject_failure,
)
from tillhouse.sources import versioned
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.versioned import FOLD_EVERY, AppendTable, KeyedTable, Version

SCHEMA = "a string, b string, amount bigint"
KEYS = ["a", "b"]


def add_up(rows):
    return rows.groupBy(*KEYS).agg(F.sum("amount").alias("amount"))


def test_merge_accumulates_across_compaction_and_ignores_replayed_batches(
    spark, database
):
    expected = Counter()
    for batch_no in range(FOLD_EVERY + 2):
        # The first two keys have the same hash, because hashing skips nulls.
        rows = [("x", None, 1), (None, "x", 10), (None, None, 100)][: batch_no % 4] + [
            (str(batch_no), "", 5)
        ]
        for _ in range(2):
            KeyedTable(database, "t", SCHEMA, KEYS).merge(
                f"batch {batch_no}", create_df(spark, rows, SCHEMA), add_up
            )
        expected.update({(a, b): amount for a, b, amount in rows})
    table = KeyedTable(database, "t", SCHEMA, KEYS)
    assert_rows_equal(
        table.read(), [(*key, amount) for key, amount in expected.items()]
    )
    assert len(table.live_versions()) == 2


def test_upsert_replaces_all_rows_with_matching_keys(spark, database):
    table = KeyedTable(database, "t", SCHEMA, ["a"])
    table.upsert(
        "first",
        create_df(spark, [("x", "1", 1), ("x", "2", 2), (None, "1", 3)], SCHEMA),
    )
    table.upsert("second", create_df(spark, [("x", "3", 4)], SCHEMA))
    assert_rows_equal(table.read(), [("x", "3", 4), (None, "1", 3)])


def test_uncommitted_write_is_not_visible(spark, database, monkeypatch):
    table = AppendTable(database, "t", SCHEMA)
    inject_failure(monkeypatch, Journal, "record")
    with pytest.raises(SimulatedJobFailure):
        table.append("stopped", create_df(spark, [("x", "y", 1)], SCHEMA))
    table.append("empty", create_df(spark, [], SCHEMA))
    assert_rows_equal(table.read(), [])
    table.append("stopped", create_df(spark, [("x", "y", 1)], SCHEMA))
    assert_rows_equal(table.read(), [("x", "y", 1)])


def test_append_new_compares_composite_keys_with_null_safe_equality(
    spark, database, no_broadcasts
):
    table = AppendTable(database, "t", SCHEMA, KEYS)
    table.append_new(
        "first", create_df(spark, [("x", None, 1), (None, None, 1)], SCHEMA)
    )
    inserted_df = table.append_new(
        "second",
        create_df(spark, [("x", None, 2), (None, "x", 2), (None, None, 2)], SCHEMA),
    )
    assert_rows_equal(inserted_df, [(None, "x", 2)])


def test_append_new_bounds_task_size_when_matching_existing_keys(
    spark, database, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(versioned, "ROWS_PER_TASK", 100)
    table = AppendTable(
        database, "t", SCHEMA, KEYS, buckets=2, locator=F.col("a").try_cast("bigint")
    )
    for start in (0, 400):
        rows = [
            (None, None, start),
            *((str(key), "", start) for key in range(start, start + 800)),
        ]
        inserted_df = table.append_new(str(start), create_df(spark, rows, SCHEMA))
    assert_rows_equal(inserted_df, [(str(key), "", 400) for key in range(800, 1200)])
    assert_rows_equal(
        table.read(),
        [
            (None, None, 0),
            *((str(key), "", 0 if key < 800 else 400) for key in range(1200)),
        ],
    )
    assert (
        max(Counter(table.read().select(F.input_file_name()).collect()).values()) < 120
    )


@pytest.mark.parametrize(
    "rows_per_task", [1, 1000], ids=["split buckets", "whole buckets"]
)
def test_append_least_keeps_minimum_row_per_new_key(
    spark, database, monkeypatch, rows_per_task
):
    monkeypatch.setattr(versioned, "ROWS_PER_TASK", rows_per_task)
    table = AppendTable(database, "t", SCHEMA, KEYS, buckets=2)
    first_batch = [("x", None, 3), ("x", None, None), ("x", None, 2), (None, None, 1)]
    second_batch = [
        ("x", None, 0),
        (None, "x", 5),
        (None, "x", 5),
        (None, None, 0),
        ("y", "", None),
    ]
    for batch_id, rows in (
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ):
        table.append_least(batch_id, create_df(spark, rows, SCHEMA))
    assert_rows_equal(
        table.read(), [("x", None, 2), (None, None, 1), (None, "x", 5), ("y", "", None)]
    )


def test_oversized_batch_is_sorted_in_more_tasks_than_buckets(
    spark, database, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_TASK", 100)
    table = AppendTable(
        database, "t", SCHEMA, KEYS, buckets=2, locator=F.col("a").try_cast("bigint")
    )
    for start in (0, 400):
        rows = [(str(key), "", start) for key in range(start, start + 800)]
        table.append_least(str(start), create_df(spark, rows + rows[-1:] * 500, SCHEMA))
    assert_rows_equal(
        table.read(), [(str(key), "", 0 if key < 800 else 400) for key in range(1200)]
    )
    assert (
        max(Counter(table.read().select(F.input_file_name()).collect()).values()) < 100
    )


def test_existing_rows_are_not_shuffled_when_shuffle_partitions_increase(
    spark, database, no_broadcasts, settings
):
    AppendTable(database, "t", SCHEMA, KEYS).append(
        "first", create_df(spark, [("x", "y", 1), ("z", "z", 2)], SCHEMA)
    )
    settings({"spark.sql.shuffle.partitions": "20"})
    table = AppendTable(database, "t", SCHEMA, KEYS)
    for batch_id in ("second", "third", "second"):
        _, existing_df = table.append_to_earlier(
            batch_id, create_df(spark, [("x", "y", 3)], SCHEMA)
        )
    assert_rows_equal(existing_df, [("x", "y", 1)])
    assert "Exchange" not in get_executed_plan(existing_df)
    assert "Exchange" not in get_executed_plan(
        KeyedTable(database, "t", SCHEMA, KEYS).read()
    )


def test_each_batch_needs_one_bounded_listing_and_versions_are_compacted(
    spark, database, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = AppendTable(database, "t", SCHEMA, KEYS, buckets=1)
    original_names = Location.names
    listing_sizes = []

    def spy_on_names(folder):
        if folder.path.endswith("/_batches"):
            listing_sizes.append(len(original_names(folder)))
        return original_names(folder)

    def append_batch(batch_no):
        return table.append_new(
            f"batch {batch_no}",
            create_df(spark, [("x", "y", batch_no), (str(batch_no), "", 0)], SCHEMA),
        )

    monkeypatch.setattr(Location, "names", spy_on_names)
    for batch_no in range(17):
        append_batch(batch_no)
    assert len(listing_sizes) == 17
    assert max(listing_sizes) <= 6
    assert_rows_equal(append_batch(3), [("3", "", 0)])
    assert len(table.live_versions()) == 1
    assert_rows_equal(
        table.read(),
        [("x", "y", 0), *((str(batch_no), "", 0) for batch_no in range(17))],
    )


def test_live_version_count_stays_bounded_over_ten_thousand_batches():
    live_versions = []
    for batch_no in range(10_000):
        new_version = Version(batch_no, "", "")
        live_versions = [
            *(
                version
                for version in live_versions
                if version.number < new_version.first_number
            ),
            new_version,
        ]
        assert [version.first_number for version in live_versions] == [
            0,
            *(version.number + 1 for version in live_versions[:-1]),
        ]
        assert len(live_versions) <= 30


def test_compaction_failure_before_archiving_old_versions_creates_no_duplicates(
    spark, database, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = AppendTable(database, "t", SCHEMA)
    inject_failure(monkeypatch, Journal, "shelve")
    with pytest.raises(SimulatedJobFailure):
        for batch_no in range(3):
            table.append(
                str(batch_no), create_df(spark, [("x", "y", batch_no)], SCHEMA)
            )
    for batch_no in range(5):
        table.append(str(batch_no), create_df(spark, [("x", "y", batch_no)], SCHEMA))
        assert_rows_equal(
            table.read(), [("x", "y", amount) for amount in range(max(batch_no, 2) + 1)]
        )


def test_batch_scans_only_overlapping_key_ranges(spark, database, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table = AppendTable(
        database, "t", SCHEMA, KEYS, locator=F.col("a").try_cast("bigint")
    )
    table.append(
        "old",
        create_df(
            spark,
            [(key, "", 1) for key in ("n/a", "-3", *map(str, range(500)))],
            SCHEMA,
        ),
    )
    _, existing_df = table.append_to_earlier(
        "new", create_df(spark, [(key, "", 2) for key in ("n/a", "-3", "499")], SCHEMA)
    )
    assert_rows_equal(existing_df, [("n/a", "", 1), ("-3", "", 1), ("499", "", 1)])
    assert "GreaterThanOrEqual(locator,499)" in get_executed_plan(existing_df)
