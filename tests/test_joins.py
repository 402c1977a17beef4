import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    collect_row_counts,
    get_executed_plan,
    create_df,
    make_order_line,
    get_partition_sizes,
    write_extracts,
)
from tillhouse.operators.joins import as_of_join, lookup, salted_lookup
from tillhouse.plans.star import Star

NUM_ROWS = 90_000


def create_skewed_df(spark):
    """Create a DataFrame in which two thirds of the rows have key 0."""
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    return spark.range(0, NUM_ROWS, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize("join", [lookup, salted_lookup])
@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", {(1, "one"): 500, (None, "none"): 500, (2, None): 1}),
        ("inner", {(1, "one"): 500, (None, "none"): 500}),
        ("left_semi", {(1,): 500, (None,): 500}),
        ("left_anti", {(2,): 1}),
    ],
)
def test_lookups_are_null_safe_and_do_not_drop_or_duplicate_rows(
    spark, no_broadcasts, join, how, expected
):
    df = create_df(spark, [(1,), (None,)] * 500 + [(2,)], "key int")
    lookup_df = create_df(
        spark, [(1, "one"), (None, "none"), (0, "unused")], "key int, name string"
    )
    assert collect_row_counts(join(df, lookup_df, "key", how)) == expected


def test_lookup_uses_skew_join_when_right_side_is_grouped_by_join_key(
    spark, no_broadcasts, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_df = create_skewed_df(spark)
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcasts, many_partitions, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    sizes = get_partition_sizes(
        salted_lookup(create_skewed_df(spark).select("key"), lookup_df, "key")
    )
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < NUM_ROWS / 6


def test_salted_lookup_broadcasts_small_table_without_shuffle(spark):
    plan = get_executed_plan(
        salted_lookup(
            create_skewed_df(spark), spark.range(3).toDF("key"), "key", "left_anti"
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(2)
    key_dates = [
        (key, day)
        for key in ("a", "b", "c", None)
        for day in (None, *(date(2023, 1, d) for d in range(1, 12)))
    ]
    rows = rng.sample(key_dates, 40)
    versions = [
        (*key_date, number) for number, key_date in enumerate(rng.sample(key_dates, 12))
    ]

    def get_effective_version(key, day):
        candidates = [
            version[1:]
            for version in versions
            if version[0] == key and day and (version[1] or date.min) <= day
        ]
        return max(
            candidates, key=lambda version: version[0] or date.min, default=(None, None)
        )

    joined_df = as_of_join(
        create_df(spark, rows, "key string, day date"),
        create_df(spark, versions, "key string, since date, number int"),
        ["key"],
        "day",
        "since",
    )
    assert_rows_equal(joined_df, [(*row, *get_effective_version(*row)) for row in rows])


def test_line_lookup_avoids_sort_merge_join_for_large_dimension(
    spark, tmp_path, no_broadcasts
):
    tables = {
        "raw_transactions": [
            make_order_line(),
            make_order_line(),
            make_order_line(customer="C2"),
        ],
        "raw_customers": [("C1", None, None, "", 7)],
    }
    star = Star.from_extracts(spark, write_extracts(tmp_path, **tables))
    joined_df = star.line_lookup(star.fact, star.customers, "customer_no").select(
        "customer_no", "country_id"
    )
    assert_rows_equal(joined_df, [("C1", 7), ("C1", 7), ("C2", None)])
    assert "SortMergeJoin" not in get_executed_plan(joined_df)
