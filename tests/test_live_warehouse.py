"""Tests for incremental warehouse updates, using a few order lines with hand-computed totals."""

from datetime import date

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    create_df,
    inject_failure,
    make_order_line,
    capture_return_values,
    write_extracts,
)
from tillhouse.incremental import marts
from tillhouse.incremental.warehouse import LiveWarehouse
from tillhouse.plans import gold
from tillhouse.plans.star import Star
from tillhouse.sources.filesystem import Journal
from tillhouse.sources.tables import SCHEMAS

INITIAL_ORDER_LINES = [
    make_order_line("T1", customer="mover", price="10"),
    make_order_line("T2", "2/1/2023", "P2", "leaver", price="20"),
    make_order_line("T3", customer="newcomer", price="40"),
]
CUSTOMER_COUNTRY_UPDATES = {"mover": 2, "leaver": None, "newcomer": 2}


@pytest.fixture
def apply(spark, database, tmp_path):
    """Apply each batch through a new warehouse instance to simulate a job restart."""
    customers = [
        (customer_no, None, None, "", 1) for customer_no in ("mover", "leaver")
    ]
    data_dir = write_extracts(
        tmp_path, raw_customers=customers, raw_countries=[(1, "Alpha"), (2, "Beta")]
    )

    def apply_batch(batch_id, lines, country_updates):
        changes = [
            (customer_no, None, None, "", country_id, date(2023, 3, 6))
            for customer_no, country_id in country_updates.items()
        ]
        warehouse = LiveWarehouse(
            database, Star.from_extracts(spark, data_dir), database
        )
        warehouse.apply(
            batch_id,
            create_df(spark, lines),
            create_df(spark, changes, SCHEMAS["customer_deliveries"]),
        )

    return apply_batch


@pytest.mark.parametrize("stopped_at", ["fact_transactions", "product_sums"])
def test_country_updates_restate_historical_sales_exactly_once_after_failure(
    database, apply, monkeypatch, stopped_at
):
    apply("first", INITIAL_ORDER_LINES, {})
    assert_rows_equal(
        database.read_table(gold.MONTHLY_MART),
        [(2023, 1, "Alpha", 10.0, 1), (2023, 2, "Alpha", 20.0, 1)],
    )

    second_batch = (
        "second",
        [make_order_line("T1", customer="mover", price="1")],
        CUSTOMER_COUNTRY_UPDATES,
    )
    inject_failure(
        monkeypatch,
        Journal,
        "record",
        when=lambda journal, *_: stopped_at in journal.folder.path,
    )
    with pytest.raises(SimulatedJobFailure):
        apply(*second_batch)
    with pytest.raises(RuntimeError, match="apply it again first"):
        apply("third", [], {})
    apply(*second_batch)
    apply("first", INITIAL_ORDER_LINES, {})

    assert_rows_equal(
        database.read_table(gold.MONTHLY_MART), [(2023, 1, "Beta", 51.0, 3)]
    )
    assert_rows_equal(database.read_table(gold.YEARLY_MART), [(2023, "Beta", 51.0, 3)])
    top_products = [("Beta", "P1", None, 51.0, 3, 1), (None, "P2", None, 20.0, 1, 1)]
    assert_rows_equal(database.read_table(gold.TOP_PRODUCTS_MART), top_products)
    customers = [
        ("mover", 1, 2, 11.0),
        ("leaver", 1, 1, 20.0),
        ("newcomer", 1, 1, 40.0),
    ]
    assert_rows_equal(database.read_table(gold.CUSTOMER_MART), customers)


def test_batch_is_parsed_once_and_aggregated_separately_by_product_and_month(
    database, apply, monkeypatch
):
    delta_dfs = capture_return_values(monkeypatch, LiveWarehouse, "_bookings")
    reparsed_dfs = capture_return_values(monkeypatch, marts, "fact_transactions")
    months = range(1, 5)
    apply(
        "first",
        [
            make_order_line("T1", f"{month}/1/2023", product, "mover")
            for month in months
            for product in "ABC"
        ],
        {},
    )
    assert_rows_equal(
        database.read_table(gold.MONTHLY_MART),
        [(2023, month, "Alpha", 3.0, 3) for month in months],
    )
    assert delta_dfs[0].count() == 4 + 3
    assert not reparsed_dfs
