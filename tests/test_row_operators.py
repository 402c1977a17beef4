import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    get_partition_sizes,
)
from tillhouse.operators import changes, cleaning, counting, placement, reshaping


def test_require_fields_drops_null_and_nan_but_keeps_empty_strings(spark):
    df = create_df(
        spark,
        [("", 1.0), (None, 1.0), ("a", math.nan), ("b", None)],
        "key string, value double",
    )
    assert_rows_equal(cleaning.require_fields(df, ["key", "value"]), [("", 1.0)])


def test_filter_positive_rejects_nan_and_infinity(spark):
    df = create_df(
        spark,
        [(value,) for value in (1e-9, 0.0, -1.0, math.nan, math.inf, None)],
        "price double",
    )
    assert_rows_equal(cleaning.filter_positive(df, ["price"]), [(1e-9,)])


def test_cast_columns_preserves_column_order_and_nulls_invalid_values(spark):
    df = create_df(
        spark,
        [("3.7", "a", "true"), ("n/a", "b", "perhaps")],
        "units string, key string, flag string",
    )
    cast_df = cleaning.cast_columns(df, {"flag": "boolean", "units": "int"})
    assert cast_df.dtypes == [("units", "int"), ("key", "string"), ("flag", "boolean")]
    assert_rows_equal(cast_df, [(3, "a", True), (None, "b", None)])


@pytest.mark.parametrize("direction", [1, -1])
def test_dedup_by_key_keeps_first_row_ordered_nulls_last(spark, direction):
    rows = [
        (None, 1, "a"),
        ("b", 1, None),
        ("b", 1, "z"),
        ("c", 1, "a"),
        ("x", None, "x"),
        ("x", None, "x"),
    ]
    deduped_df = cleaning.dedup_by_key(
        create_df(spark, rows[::direction], "first string, key int, last string"),
        ["key"],
    )
    assert_rows_equal(deduped_df, [("b", 1, "z"), ("x", None, "x")])


def test_select_as_allows_multiple_aliases_for_one_column(spark):
    selected_df = reshaping.select_as(
        create_df(spark, [(1, 2)], "a int, b int"), {"x": "b", "y": "b"}
    )
    assert selected_df.first().asDict() == {"x": 2, "y": 2}


def test_conform_columns_ignores_missing_source_columns(spark):
    source_df = create_df(spark, [(1, 2)], "`Old Name` int, spare int")
    conformed_df = reshaping.conform_columns(
        source_df, {"Old Name": "new", "absent": "x"}, ["spare", "gone"], {"label": "a"}
    )
    assert conformed_df.first().asDict() == {"new": 1, "label": "a"}


def test_flatten_fields_returns_nulls_for_null_struct(spark):
    nested_df = create_df(
        spark,
        [({"inner": {"id": 7}},), (None,)],
        "outer struct<inner: struct<id: int>>",
    )
    assert_rows_equal(
        reshaping.flatten_fields(nested_df, {"id": "outer.inner.id"}, ["outer"]),
        [(7,), (None,)],
    )


def test_unions_keep_duplicates_and_resolve_columns_by_name_or_position(spark):
    left_df = create_df(spark, [(1, 2)], "a int, b int")
    right_df = create_df(spark, [(2, 1)], "b int, a int")
    assert_rows_equal(reshaping.union_by_name(left_df, right_df), [(1, 2), (1, 2)])
    assert_rows_equal(reshaping.union_all(left_df, right_df), [(1, 2), (2, 1)])
    assert_rows_equal(counting.row_count(reshaping.union_all(*[left_df] * 61)), [(61,)])
    with pytest.raises(AnalysisException):
        reshaping.union_by_name(left_df, right_df.drop("a"))


def test_changed_rows_distinguishes_null_values_from_missing_rows(spark):
    old_df = create_df(
        spark,
        [(None, 1), ("same", None), ("gone", None), ("emptied", 2)],
        "key string, value int",
    )
    new_df = create_df(
        spark,
        [(None, 1), ("same", None), ("come", None), ("emptied", None)],
        "key string, value int",
    )
    expected = [
        ("gone", "deleted", None, None),
        ("come", "inserted", None, None),
        ("emptied", "updated", None, 2),
    ]
    assert_rows_equal(changes.changed_rows(old_df, new_df, ["key"]), expected)


def test_with_columns_once_prevents_inlining_into_downstream_filters(spark):
    df = reshaping.with_columns_once(spark.range(5), {"root": F.sqrt("id")}).filter(
        "root > 1 AND root < 2"
    )
    assert get_executed_plan(df).count("SQRT") == 1


def test_word_count_splits_only_on_ascii_whitespace(spark):
    text_df = create_df(
        spark,
        [(" a A\ta\r\n\fa. a\N{NO-BREAK SPACE}a",), ("",), (None,)],
        "text string",
    )
    assert_rows_equal(
        counting.word_count(text_df, "text"),
        [("a", 2), ("A", 1), ("a.", 1), ("a\N{NO-BREAK SPACE}a", 1)],
    )


def test_rebalance_distributes_identical_rows_evenly(spark):
    duplicates_df = spark.range(0, 400, numPartitions=1).select(F.lit("same"))
    assert get_partition_sizes(placement.rebalance(duplicates_df)) == [100] * 4
    with pytest.raises(ValueError, match="at least 1"):
        placement.rebalance(duplicates_df, 0)


def test_cached_unpersists_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(SimulatedJobFailure), placement.cached(df):
        assert df.storageLevel.useMemory
        raise SimulatedJobFailure
    assert not df.storageLevel.useMemory


def test_run_concurrently_finishes_all_jobs_before_raising(spark):
    results = []

    def fail():
        raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        placement.run_concurrently(
            spark, [fail, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
