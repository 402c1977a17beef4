from datetime import date

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    collect_row_counts,
    create_df,
    inject_failure,
    make_order_line,
)
from tillhouse.plans import compaction
from tillhouse.plans.compaction import compact_raw_layer, describe_files
from tillhouse.sources.filesystem import Journal, Location
from tillhouse.sources.raw_layer import (
    LOAD_DATE_COLUMNS,
    read_raw,
    stamp_load_date_from_delivery,
    write_raw,
)


@pytest.fixture
def folder(spark, tmp_path):
    """Write unevenly sized files: 912 identical rows in one load date partition and three rows in another."""
    for num_copies in (900, 10, 2):
        rows = [make_order_line(delivered=date(2023, 1, 2))] * num_copies + [
            make_order_line(str(num_copies), delivered=date(2023, 2, 6))
        ]
        stamp_load_date_from_delivery(create_df(spark, rows)).repartition(
            2
        ).write.parquet(str(tmp_path), "append", LOAD_DATE_COLUMNS)
    return str(tmp_path)


def test_identical_rows_are_distributed_evenly_up_to_max_files(spark, folder):
    original_counts = collect_row_counts(read_raw(spark, folder))
    for max_files in (3, 2):
        compact_raw_layer(spark, folder, max_files=max_files, rows_per_file=100)
        file_stats_df = describe_files(read_raw(spark, folder))
        assert_rows_equal(
            file_stats_df.select("day", "row_count", "file_count"),
            [(2, 912, max_files), (6, 3, 1)],
        )
        assert file_stats_df.filter(
            "largest_file_rows > 1.05 * row_count / file_count"
        ).isEmpty()
    assert collect_row_counts(read_raw(spark, folder)) == original_counts


def test_partitions_outside_date_range_are_not_rewritten(spark, folder):
    january_files = {
        path for path in read_raw(spark, folder).inputFiles() if "month=1" in path
    }
    compact_raw_layer(spark, folder, first=date(2023, 2, 1))
    assert len(set(read_raw(spark, folder).inputFiles()) ^ january_files) == 1


@pytest.mark.parametrize(
    ("owner", "method", "when"),
    [
        (Journal, "record", lambda _, entry: entry != "swapped"),
        (Location, "move_to", lambda source, _: "fresh" in source.path),
        (Location, "move_to", lambda source, _: "month=2" in source.path),
        (Journal, "record", lambda _, entry: entry == "swapped"),
    ],
    ids=["before the swap", "within a date", "between dates", "after the swap"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, folder, monkeypatch, owner, method, when
):
    original_counts = collect_row_counts(read_raw(spark, folder))
    inject_failure(monkeypatch, owner, method, when)
    with pytest.raises(SimulatedJobFailure):
        compact_raw_layer(spark, folder)
    compact_raw_layer(spark, folder)
    assert collect_row_counts(read_raw(spark, folder)) == original_counts
    assert len(read_raw(spark, folder).inputFiles()) == 2


def test_row_count_mismatch_preserves_original_files(spark, folder, monkeypatch):
    original_files = set(read_raw(spark, folder).inputFiles())
    monkeypatch.setattr(
        compaction, "write_raw", lambda df, path: write_raw(df.distinct(), path)
    )
    with pytest.raises(RuntimeError, match="as many rows"):
        compact_raw_layer(spark, folder)
    assert set(read_raw(spark, folder).inputFiles()) == original_files


def test_compacts_requested_range_after_recovering_interrupted_swap(
    spark, folder, monkeypatch
):
    inject_failure(
        monkeypatch, Location, "move_to", lambda source, _: "fresh" in source.path
    )
    with pytest.raises(SimulatedJobFailure):
        compact_raw_layer(spark, folder, last=date(2023, 1, 31))
    compact_raw_layer(spark, folder, first=date(2023, 2, 1))
    assert_rows_equal(
        describe_files(read_raw(spark, folder)).select("row_count", "file_count"),
        [(912, 1), (3, 1)],
    )
