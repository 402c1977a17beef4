"""Test audits and reports on small inputs with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.support import assert_rows_equal, create_df, make_order_line, write_extracts
from tillhouse.analytics.queries import sales_bridge
from tillhouse.quality import quarantine, queries
from tillhouse.quality.completeness import delivery_health


def test_malformed_key_is_repaired_only_if_match_is_unique(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        raw_products=[
            (product_no, "name") for product_no in ("007A", "0010", "05", "005", "000")
        ],
        raw_transactions=[
            make_order_line(product=key)
            for key in (" 7a", " 7a", "10.0", "007A", "5", "1", "")
        ],
    )
    expected = [("product", " 7a", "007A", 2, 2.0), ("product", "10.0", "0010", 1, 1.0)]
    assert_rows_equal(queries.key_repairs(spark, folder), expected)


def test_sale_date_is_repaired_to_date_shortly_before_delivery(spark, tmp_path):
    expected_date = date(2023, 1, 5)
    expected_repairs = {
        "1/5/2023 14:05": (expected_date, "with_time"),
        "2023-01-05": (expected_date, "iso"),
        "1/5/23": (expected_date, "short_year"),
        "5/1/2023": (expected_date, "day_first"),
        "1/5/2032": (expected_date, "wrong_year"),
        "12/30/2012": (date(2022, 12, 30), "wrong_year"),
        **dict.fromkeys(["2023-03-01", "2/30/2023", "pending", None], (None, None)),
    }
    folder = write_extracts(
        tmp_path,
        raw_transactions=[
            make_order_line(day=raw_date)
            for raw_date in (*expected_repairs, "1/5/2023")
        ],
    )
    repairs_df = queries.sale_date_repairs(spark, folder).select(
        "sale_date", "repaired_on", "method"
    )
    assert_rows_equal(
        repairs_df,
        [(raw_date, *repair) for raw_date, repair in expected_repairs.items()],
    )


def test_sales_bridge_reconciles_year_over_year_change(spark, tmp_path):
    prior_year = [("1/5/2022", "kept", "10", "2"), ("1/5/2022", "lost", "1", "7")]
    current_year = [("1/5/2023", "kept", "15", "3"), ("1/5/2023", "new", "2", "2")]
    folder = write_extracts(
        tmp_path,
        raw_transactions=[
            make_order_line("T", day, product, "C1", units, price)
            for day, product, units, price in prior_year + current_year
        ],
        raw_customers=[("C1", None, None, "", 1)],
        raw_countries=[(1, "Alpha")],
    )
    assert_rows_equal(
        sales_bridge(spark, folder),
        [("Alpha", 2023, 27.0, 15.0, 10.0, 4.0, -7.0, 49.0)],
    )


def test_gaps_are_detected_per_series_and_rejected_orders_count_as_present(
    spark, tmp_path
):
    order_numbers = [
        "1",
        "02",
        "2",
        "5",
        "7",
        "9" * 18,
        "9" * 19,
        "R3",
        "R6",
        " 3",
        "",
        None,
    ]
    folder = write_extracts(
        tmp_path,
        raw_transactions=[
            make_order_line(order_no, price="n/a") for order_no in order_numbers
        ],
    )
    expected = [
        ("", 4, 4, 1),
        ("", 6, 6, 1),
        ("", 8, 10**18 - 2, 10**18 - 9),
        ("R", 4, 5, 2),
    ]
    assert_rows_equal(
        queries.missing_order_numbers(spark, folder).drop("fill_rate", "presumed_lost"),
        expected,
    )


def test_only_dense_series_gaps_are_presumed_lost_and_reformatted_numbers_count_as_present(
    spark, tmp_path
):
    order_numbers = [
        "1",
        "2.0",
        *map(str, range(3, 10)),
        *map(str, range(11, 21)),
        "R1",
        "r2",
        "R10",
    ]
    folder = write_extracts(
        tmp_path,
        raw_transactions=[make_order_line(order_no) for order_no in order_numbers],
    )
    assert_rows_equal(
        queries.missing_order_numbers(spark, folder),
        [("", 10, 10, 1, 0.95, True), ("R", 3, 9, 7, 0.3, False)],
    )


def test_missing_deliveries_raise_alarms_but_late_and_resumed_deliveries_do_not(spark):
    start = date(2023, 1, 2)
    lines = [
        make_order_line(delivered=start + timedelta(days))
        for days in (0, 7, 15, 21, 63, 70)
    ] * 5
    alarms_df = delivery_health(
        create_df(spark, lines), due_through=start + timedelta(80)
    ).filter("alarm AND measure = 'rows'")
    assert_rows_equal(
        alarms_df,
        [
            (start + timedelta(days), "rows", 0.0, 5.0, True)
            for days in (28, 35, 42, 49, 56, 77)
        ],
    )


def test_seasonal_peak_raises_no_alarm_in_second_year(spark):
    row_counts = {week: 9 if week in (10, 62, 66) else 2 for week in range(70)}
    mondays = [date(2021, 1, 4) + timedelta(weeks=week) for week in row_counts]
    lines = [
        make_order_line(delivered=mondays[week])
        for week, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    alarms_df = (
        delivery_health(create_df(spark, lines))
        .filter("alarm")
        .select("delivery_date", "measure")
    )
    assert_rows_equal(alarms_df, [(mondays[10], "rows"), (mondays[66], "rows")])


def test_truncated_file_and_date_format_change_raise_alarms_only_in_affected_weeks(
    spark, tmp_path
):
    mondays = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(8)]
    row_count_overrides = {mondays[3]: 4}
    date_overrides = {mondays[5]: "2023-02-01"}
    lines = [
        make_order_line(day=date_overrides.get(monday, "1/1/2023"), delivered=monday)
        for monday in mondays
        for _ in range(row_count_overrides.get(monday, 10))
    ]
    health_df = queries.delivery_health(
        spark, write_extracts(tmp_path, raw_transactions=lines)
    )
    expected = [
        (mondays[3], "rows", 4.0, 10.0),
        (mondays[5], "undated_share", 1.0, 0.0),
    ]
    assert_rows_equal(health_df.filter("alarm").drop("alarm"), expected)


def test_duplicate_line_with_price_error_is_corrected_once_per_issue(spark, tmp_path):
    lines = [make_order_line(f"T{i}", price="2") for i in range(5)]
    lines += [
        make_order_line("slipped", price="200"),
        make_order_line("R1", quantity="-1", price="2"),
    ] * 2
    corrections_df = queries.monthly_sales_corrections(
        spark, write_extracts(tmp_path, raw_transactions=lines)
    )
    assert_rows_equal(corrections_df, [(2023, 1, 410.0, -200.0, -198.0, -2.0, 10.0)])


def test_fact_and_quarantine_split_fails_on_row_count_mismatch(
    spark, database, monkeypatch
):
    raw_df = create_df(
        spark, [make_order_line("good"), *[make_order_line("free", price="0")] * 2]
    )
    quarantine.split_transactions(raw_df, database, date(2024, 1, 15))
    assert_rows_equal(
        database.read_table("fact_transactions").select("transaction_no", "day"),
        [("good", 15)],
    )
    original_rejected_lines = quarantine.rejected_lines
    monkeypatch.setattr(
        quarantine, "rejected_lines", lambda df: original_rejected_lines(df).distinct()
    )
    with pytest.raises(RuntimeError, match="3 order lines came in"):
        quarantine.split_transactions(raw_df, database, date(2024, 1, 15))
