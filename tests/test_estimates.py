"""Tests that compare approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import collect_row_counts, run_reference_sql
from tillhouse.analytics import orders, products, queries
from tillhouse.plans.star import Star


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request, awkward_dir, samples):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.01")


@pytest.fixture(scope="module")
def lines(data_dir):
    return run_reference_sql(data_dir, "country_lines")


@pytest.fixture(scope="module")
def order_amounts(lines):
    """Return line amounts grouped by country and order."""
    amounts_by_country = defaultdict(lambda: defaultdict(list))
    for line in lines:
        amounts_by_country[line["country"]][
            line["customer_no"], line["transaction_no"]
        ].append(line["amount"])
    return amounts_by_country


def test_approx_active_customers_is_within_three_percent(spark, data_dir, lines):
    customers_by_group = defaultdict(list)
    for line in lines:
        if line["country"] is not None and (day := line["sold_on"]):
            for month in (day.month, None):
                customers_by_group[line["country"], day.year, month].append(
                    line["customer_no"]
                )
    estimates = {
        row[:3]: row
        for row in queries.approx_active_customers(spark, data_dir).collect()
    }
    assert estimates.keys() == customers_by_group.keys()
    for group_key, customers in customers_by_group.items():
        assert estimates[group_key].line_count == len(customers)
        assert estimates[group_key].active_customers == pytest.approx(
            len(set(customers)), rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, order_amounts
):
    quantiles = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in quantiles} == {
        (country, p) for country in order_amounts for p in (25, 50, 75, 90, 99)
    }
    for country, percentile, total_orders, value in quantiles:
        values = sorted(
            float(sum(amounts)) for amounts in order_amounts[country].values()
        )
        assert total_orders == len(values)
        assert value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.005) * total_orders
        assert bisect_right(values, value) >= (percentile / 100 - 0.005) * total_orders


def assert_best_sellers(actual_rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.product_no: row.estimated_lines for row in actual_rows}
    assert {row.total_lines for row in actual_rows} == {total}
    assert {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_approx_best_sellers_finds_all_heavy_hitters(spark, data_dir, lines):
    exact_counts = Counter(line["product_no"] for line in lines)
    assert_best_sellers(
        queries.approx_best_sellers(spark, data_dir).collect(), exact_counts
    )


def test_approx_best_sellers_handles_cardinality_above_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    product = (
        F.when(bucket < 50, "")
        .when(bucket < 89, "just too rare")
        .when(F.col("id") < 3000, "early burst")
    )
    fact_df = spark.range(0, 400_000, numPartitions=3).select(
        product.otherwise(F.hex("id")).alias("product_no")
    )
    assert_best_sellers(
        products.approx_best_sellers(fact_df).collect(),
        Counter(fact_df.toArrow()[0].to_pylist()),
    )


def test_sample_orders_returns_ten_percent_of_complete_orders_per_country(
    spark, data_dir, order_amounts
):
    sample = queries.sample_orders(spark, data_dir).collect()
    sizes = {
        country: math.ceil(len(amounts) / 10)
        for country, amounts in order_amounts.items()
    }
    assert Counter(row.country for row in set(sample)) == sizes
    for country, customer_no, transaction_no, *metrics in sample:
        amounts = order_amounts[country][customer_no, transaction_no]
        assert metrics == [
            len(amounts),
            float(sum(amounts)),
            len(order_amounts[country]) / sizes[country],
        ]


def test_sample_orders_is_unbiased_and_independent_of_row_order(spark, samples):
    orders_df = orders.aggregate_orders_with_country(
        Star.from_extracts(spark, str(samples / "sf0.1"))
    )
    sample_df = orders.sample_orders(orders_df)
    assert collect_row_counts(sample_df) == collect_row_counts(
        orders.sample_orders(orders_df.repartition(3))
    )
    for column in ("order_value", "transaction_no"):
        values, sampled = (
            sorted(df.select(column).toArrow()[0].to_pylist())
            for df in (orders_df, sample_df)
        )
        assert bisect_right(sampled, values[len(values) // 2]) / len(
            sampled
        ) == pytest.approx(0.5, abs=0.02)
