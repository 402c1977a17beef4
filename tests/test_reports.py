"""Check report rows and column types against hand-computed results for a small dataset."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    make_order_line,
    get_partition_sizes,
    write_extracts,
)
from tillhouse.analytics import queries, returns
from tillhouse.plans.side_files import rate_midpoints
from tillhouse.quality.queries import monthly_restatements, top_products_changes
from tillhouse.registers.harmonize import (
    FLAT_FILE_SCHEMA,
    NESTED_FILE_SCHEMA,
    harmonize_sources,
)

JANUARY_5 = date(2023, 1, 5)
JANUARY_11 = date(2023, 1, 11)
FEBRUARY_2 = date(2023, 2, 2)
EARLY, LATE = date(2023, 2, 6), date(2023, 12, 4)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write sample extracts where customers A and B are in Alpha and X has no customer record."""
    order_lines = [
        ("T1", "1/5/2023", "mug", "A", "2", "10", EARLY),
        ("T1", "1/5/2023", "rug", "A", "1", "5", EARLY),
        ("T2", "1/11/2023", "mug", "B", "1", "10", LATE),
        ("T3", "2/2/2023", "rug", "B", "8", "5", LATE),
        ("T4", "never", "mug", "X", "1", "7", EARLY),
        ("R1", "2/2/2023", "mug", "A", "-1", "10", EARLY),
        ("R2", "1/11/2023", "rug", "B", "-3", "5", EARLY),
    ]
    customers = [(customer_no, None, None, "", 1) for customer_no in "AB"]
    data_dir = tmp_path_factory.mktemp("shop")
    return write_extracts(
        data_dir,
        raw_transactions=order_lines,
        raw_customers=customers,
        raw_countries=[(1, "Alpha")],
    )


def assert_report(report_df, expected_types, expected_rows):
    assert " ".join(dtype for _, dtype in report_df.dtypes) == expected_types
    assert_rows_equal(report_df, expected_rows)


def test_sales_rollup_distinguishes_null_countries_and_dates_from_subtotals(
    spark, shop
):
    january = (35.0, 4, 2, 2)
    february = (40.0, 8, 1, 1)
    year = (75.0, 12, 3, 2)
    undated = (7.0, 1, 1, 1)
    levels = ("country_month", "country_year", "country", "month", "year")
    expected = [
        *(
            ("country_month", "Alpha", 2023, 1, *january),
            ("country_month", "Alpha", 2023, 2, *february),
        ),
        *(
            ("country_year", "Alpha", 2023, None, *year),
            ("country", "Alpha", None, None, *year),
        ),
        *(
            ("month", None, 2023, 1, *january),
            ("month", None, 2023, 2, *february),
            ("year", None, 2023, None, *year),
        ),
        *((level, None, None, None, *undated) for level in levels),
        ("all", None, None, None, 82.0, 13, 4, 3),
    ]
    assert_report(
        queries.sales_rollup(spark, shop),
        "string string int int double bigint bigint bigint",
        expected,
    )


def test_cohort_retention_reports_share_of_returning_customers(spark, shop):
    expected = [
        (date(2023, 1, 1), 0, 2, 2, 1.0, 35.0, 17.5),
        (date(2023, 1, 1), 1, 2, 1, 0.5, 40.0, 37.5),
    ]
    assert_report(
        queries.cohort_retention(spark, shop),
        "date int bigint bigint double double double",
        expected,
    )


def test_rfm_scores_reflect_number_of_lower_ranked_customers(spark, shop):
    expected = [("A", 375, 1, 25.0, 1, 1, 1), ("B", 347, 2, 50.0, 3, 3, 3)]
    assert_report(
        queries.customer_rfm(spark, shop),
        "string int bigint double int int int",
        expected,
    )


def test_daily_sales_trend_uses_7_and_28_day_rolling_windows(spark, shop):
    days = [
        (JANUARY_5, 25.0, 25.0, 25.0, 1),
        (JANUARY_11, 10.0, 35.0, 35.0, 2),
        (FEBRUARY_2, 40.0, 40.0, 50.0, 1),
    ]
    expected = [("Alpha", *day) for day in days]
    assert_report(
        queries.daily_sales_trend(spark, shop),
        "string date double double double bigint",
        expected,
    )


def test_returns_match_only_earlier_sales(spark, shop):
    expected = [
        ("R1", "A", "mug", FEBRUARY_2, 1, "T1", JANUARY_5, 28),
        ("R2", "B", "rug", JANUARY_11, 3, None, None, None),
    ]
    assert_report(
        queries.match_returns_to_sales(spark, shop),
        "string string string date bigint string date int",
        expected,
    )


def test_heavily_duplicated_return_is_distributed_across_partitions(
    spark, no_broadcasts, many_partitions
):
    return_row = (
        create_df(spark, [make_order_line("R1", quantity="-1")]).first().asDict()
    )
    duplicates_df = spark.range(40_000, numPartitions=16).select(
        *(F.lit(v).alias(name) for name, v in return_row.items())
    )
    partition_sizes = get_partition_sizes(returns.match_returns_to_sales(duplicates_df))
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) <= 20_000


def test_monthly_top_products_include_previous_rank_without_full_sort(spark, shop):
    top_products = [
        (1, "mug", None, 30.0, 1, None),
        (1, "rug", None, 5.0, 2, None),
        (2, "rug", None, 40.0, 1, 2),
    ]
    report_df = queries.monthly_top_products(spark, shop)
    assert_report(
        report_df,
        "string int int string string double int int",
        [("Alpha", 2023, *row) for row in top_products],
    )
    assert not [
        node
        for node in ("ExistingRDD", "Window")
        if node in get_executed_plan(report_df)
    ]


def test_late_arriving_data_restates_monthly_totals(spark, shop):
    expected = [
        (2023, 1, EARLY, 6, 2, 25.0, 25.0, 25 / 35),
        (2023, 1, LATE, 307, 1, 10.0, 35.0, 1.0),
        (2023, 2, LATE, 279, 1, 40.0, 40.0, 1.0),
    ]
    assert_report(
        monthly_restatements(spark, shop),
        "int int date int bigint double double double",
        expected,
    )


def test_late_arriving_data_swaps_top_product_ranks(spark, shop):
    expected = [
        ("Alpha", "mug", "updated", 30.0, 3, 2, 20.0, 2, 1),
        ("Alpha", "rug", "updated", 45.0, 9, 1, 5.0, 1, 2),
    ]
    assert_report(
        top_products_changes(spark, shop),
        "string string string double bigint int double bigint int",
        expected,
    )


def test_harmonize_sources_maps_both_registers_to_common_schema(spark):
    # The establishments are synthetic test data.
    flat_record = {
        "hsisid": "01",
        "facility_name": "Inn",
        "state_code": "ZZ",
        "coord_x": 1.5,
    }
    flat_df = create_df(spark, [flat_record], FLAT_FILE_SCHEMA)
    nested_record = {
        "id": "7",
        "premise_name": "Bar",
        "type_description": "1 - Pub - Old",
        "geolocation": [2.5],
    }
    harmonized_df = harmonize_sources(
        flat_df, create_df(spark, [(nested_record,), (None,)], NESTED_FILE_SCHEMA)
    )
    expected = [
        ("01", "Inn", None, 1.5, None, "Wake", "ZZ_Wake_01"),
        ("7", "Bar", "Pub", 2.5, None, "Durham", None),
        (None, None, None, None, None, "Durham", None),
    ]
    selected_df = harmonized_df.select(
        "dataset_id", "name", "type", "geo_x", "geo_y", "county", "id"
    )
    assert_report(
        selected_df, "string string string double double string string", expected
    )


def test_rate_midpoint_requires_both_confidence_limits(spark, tmp_path):
    header = "Upper Confidence Limit,Lower Confidence Limit,county_id,report_year,state_name,county_name,birth_rate"
    (tmp_path / "rates.csv").write_text(f"{header}\n4,1,7,2020,S,C,2\n,1,8,2020,S,,2\n")
    expected = [
        (7, 2020, "S", "C", 2.0, 1.0, 4.0, 2.5, 1.0, 4.0),
        (8, 2020, "S", None, 2.0, 1.0, None, None, 1.0, None),
    ]
    assert_report(
        rate_midpoints(spark, [str(tmp_path)]),
        "bigint int string string" + " double" * 6,
        expected,
    )
