from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan, get_partition_sizes
from tillhouse.operators import placement
from tillhouse.operators.placement import in_even_runs
from tillhouse.sources.raw_layer import LOAD_DATE_COLUMNS, stamp_load_date


@pytest.mark.parametrize(
    ("rows", "sizes"), [(0, []), (2, [1, 1]), (42, [10, 10, 11, 11])]
)
def test_balanced_partitions_preserve_rows_and_avoid_sort_by_load_date(
    spark, rows, sizes
):
    skewed_df = spark.range(100, numPartitions=7).filter(f"id < {rows}")
    with in_even_runs(skewed_df, 4) as balanced_df:
        assert_rows_equal(balanced_df, [(row_id,) for row_id in range(rows)])
        assert sorted(get_partition_sizes(balanced_df)) == sizes
        dated_df = stamp_load_date(balanced_df, date(2024, 1, 15))
        assert "Sort" not in get_executed_plan(
            dated_df.sortWithinPartitions(*LOAD_DATE_COLUMNS)
        )


def test_read_amplification_is_bounded_for_single_partition_input(spark, monkeypatch):
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 30)
    with in_even_runs(spark.range(1000, numPartitions=1), 4) as balanced_df:
        assert_rows_equal(balanced_df, [(row_id,) for row_id in range(1000)])
        files_read = set(
            balanced_df.select(F.spark_partition_id(), F.input_file_name()).collect()
        )
        rows_scanned = [
            sum(
                pq.read_metadata(file).num_rows
                for task, file in files_read
                if task == partition_id
            )
            for partition_id in range(4)
        ]
    assert all(250 <= row_count <= 250 + 2 * 30 for row_count in rows_scanned)
