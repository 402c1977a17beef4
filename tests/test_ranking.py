"""Compare distributed ranking with window functions, using groups and ties that span multiple partitions."""

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    collect_row_counts,
    get_executed_plan,
    create_df,
    get_partition_sizes,
)
from tillhouse.operators import ranking

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = random.Random(3)
ROWS = [
    (
        _RNG.choice(["hot"] * 12 + ["a", "b", None]),
        _RNG.choice([5] * 20 + [None] * 5 + [*range(12)]),
        key,
    )
    for key in range(1200)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, "team string, value int, key int")


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_with_rank_matches_window_rank(rows, group_by):
    expected_df = rows.select(
        "*", F.rank().over(Window.partitionBy(*group_by).orderBy(F.desc("value")))
    )
    assert collect_row_counts(
        ranking.with_rank(rows, group_by, "value")
    ) == collect_row_counts(expected_df)


def test_with_rank_shuffles_once_and_matches_window_on_special_floats(spark):
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        5e-324,
        1.0,
        math.nextafter(1.0, 2),
    ] * 3
    df = create_df(spark, list(enumerate(values)), "key int, value double")
    ranked_df = ranking.with_rank(df, [], "value")
    assert collect_row_counts(ranked_df.drop("value")) == collect_row_counts(
        df.select("key", F.rank().over(Window.orderBy(F.desc("value"))))
    )
    assert re.findall(r"\bExchange \w+", get_executed_plan(ranked_df)) == [
        "Exchange hashpartitioning"
    ]


def test_with_rank_distributes_skewed_groups_and_ties_across_partitions(rows):
    assert (
        max(get_partition_sizes(ranking.with_rank(rows, ["team"], "value")))
        < len(ROWS) / 5
    )


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_row_number_and_running_total_match_window_functions(rows, group_by):
    order_by = [F.desc("value"), F.col("key")]
    window = Window.partitionBy(*group_by)
    row_number = F.row_number().over(window.orderBy(*order_by))
    running_total = F.sum("key").over(window.orderBy(*order_by))
    numbered_df = ranking.with_row_number(rows, group_by, order_by)
    assert collect_row_counts(numbered_df) == collect_row_counts(
        rows.select("*", row_number, F.count("*").over(window))
    )
    running_df = ranking.with_running_total(rows, group_by, order_by, "key")
    assert collect_row_counts(running_df) == collect_row_counts(
        rows.select("*", row_number, running_total, F.sum("key").over(window))
    )


def test_exact_percentiles_use_nearest_rank(rows):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = []
    for team in ("hot", "a", "b", None):
        values = sorted(
            value
            for row_team, value, _ in ROWS
            if row_team == team and value is not None
        )
        expected.append(
            (
                team,
                len(values),
                *(
                    values[math.ceil(p * len(values) / 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    counts_df = rows.dropna(subset="value").groupBy("team", "value").count()
    assert_rows_equal(
        ranking.exact_percentiles(counts_df, ["team"], "value", percentiles), expected
    )


def test_top_ranked_keeps_ties_and_applies_limit_before_shuffle(spark):
    df = create_df(
        spark, [("a", value) for value in (9, 7, 7, 5)], "team string, value int"
    )
    top_df = ranking.top_ranked(df, ["team"], [F.desc("value")], 2)
    assert_rows_equal(top_df, [("a", 9, 1), ("a", 7, 2), ("a", 7, 2)])
    assert "Partial" in get_executed_plan(top_df)
