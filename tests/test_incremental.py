"""Tests that incrementally updated tables match a full rebuild, regardless of batch boundaries or failures."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    create_df,
    inject_failure,
    make_order_line,
    read_rows,
    run_reference_sql,
)
from tillhouse.incremental.customers import CustomerDimension
from tillhouse.plans.star import CUSTOMER_ATTRIBUTES, Star
from tillhouse.sources.filesystem import Journal
from tillhouse.sources.tables import CUSTOMER_SCHEMA, SCHEMAS
from tillhouse.streaming.distinct_lines import DistinctLines
from tillhouse.streaming.spells import BuyingSpells
from tillhouse.streaming.weekly import WeeklySales


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    return Star.from_extracts(spark, awkward_dir).materialized()


@pytest.fixture
def merge_roughly(spark, monkeypatch):
    """Merge rows in three random batches. The second fails just before commit, then is retried and replayed."""

    def merge(target, rows, table="raw_transactions"):
        rows = random.Random(10).sample(rows, len(rows))
        first_df, second_df, third_df = (
            create_df(spark, rows[start::3], SCHEMAS[table]) for start in range(3)
        )
        target.merge("first", first_df)
        committed_rows = target.read().collect()
        inject_failure(
            monkeypatch,
            Journal,
            "record",
            when=lambda journal, *_: journal.folder.path.startswith(target.folder),
        )
        with pytest.raises(SimulatedJobFailure):
            target.merge("second", second_df)
        assert_rows_equal(target.read(), committed_rows)
        for batch_id, batch_df in (
            ("second", second_df),
            ("third", third_df),
            ("second", second_df),
            ("empty", first_df.limit(0)),
        ):
            target.merge(batch_id, batch_df)
        return target.read()

    return merge


def test_merged_dimension_matches_current_customer_history_records(
    awkward_dir, database, star, merge_roughly
):
    dimension = CustomerDimension(database)
    dimension.start_from(star.customers)
    merged_df = merge_roughly(
        dimension, read_rows(awkward_dir, "customer_deliveries"), "customer_deliveries"
    )
    columns = ["customer_no", *CUSTOMER_ATTRIBUTES]
    history = run_reference_sql(awkward_dir, "customer_history")
    assert_rows_equal(
        merged_df.select(columns),
        [map(row.get, columns) for row in history if row["is_current"]],
    )


def test_out_of_order_update_does_not_overwrite_newer_record(spark, database):
    old, new = date(2022, 1, 3), date(2023, 1, 2)
    dimension = CustomerDimension(database)
    dimension.start_from(
        create_df(
            spark,
            [("moved", "A", "A", "", 1), ("came back", "B", None, "", 1)],
            CUSTOMER_SCHEMA,
        )
    )
    batches = {
        "new": [
            ("moved", None, "A", "", 2, new),
            ("came back", "B", None, "", 1, new),
            ("new", "Z", "C", "", 1, new),
        ],
        "old": [
            ("moved", "A", "A", "", 3, old),
            ("came back", "B", None, "", 3, old),
            ("new", "C", "C", "", 1, new),
        ],
    }
    for batch_id, rows in batches.items():
        dimension.merge(
            batch_id, create_df(spark, rows, SCHEMAS["customer_deliveries"])
        )
    assert_rows_equal(
        dimension.read().select(
            "customer_no", "first_name", "country_id", "last_delivery", "outcome"
        ),
        [
            ("moved", None, 2, new, "updated"),
            ("came back", "B", 1, new, "unchanged"),
            ("new", "C", 1, new, "inserted"),
        ],
    )


def test_late_line_merges_two_sessions_and_counts_shared_order_once(spark, database):
    sessions = BuyingSpells(database)
    start_date = date(2023, 1, 1)
    end_date = date(2023, 3, 2)
    sessions.merge(
        "first",
        create_df(
            spark,
            [make_order_line("long", "1/1/2023"), make_order_line("long", "3/2/2023")],
        ),
    )
    assert_rows_equal(
        sessions.read(),
        [("C1", start_date, start_date, 1, 1.0), ("C1", end_date, end_date, 1, 1.0)],
    )
    sessions.merge("late", create_df(spark, [make_order_line("bridge", "1/31/2023")]))
    assert_rows_equal(sessions.read(), [("C1", start_date, end_date, 2, 3.0)])


def test_sessions_match_brute_force_with_multi_day_orders(database, merge_roughly):
    rng = random.Random(11)
    purchases = [
        (
            f"C{rng.randrange(20)}",
            date(2022, 1, 1) + timedelta(5 * rng.randrange(80)),
            f"T{rng.randrange(6)}",
        )
        for _ in range(450)
    ]
    sessions = defaultdict(list)
    for customer, day, order in sorted(purchases):
        if not sessions[customer] or (day - sessions[customer][-1][-1][0]).days > 30:
            sessions[customer].append([])
        sessions[customer][-1].append((day, order))
    expected = [
        (
            customer,
            session[0][0],
            session[-1][0],
            len({order for _, order in session}),
            float(len(session)),
        )
        for customer in sessions
        for session in sessions[customer]
    ]
    lines = [
        make_order_line(order, f"{day:%m/%d/%Y}", customer=customer)
        for customer, day, order in purchases
    ]
    assert_rows_equal(merge_roughly(BuyingSpells(database), lines), expected)


def test_distinct_lines_deduplicates_across_batches(
    awkward_dir, database, merge_roughly
):
    rows = read_rows(awkward_dir, "raw_transactions")
    deduplicated_df = merge_roughly(DistinctLines(database), rows * 2)
    assert_rows_equal(
        deduplicated_df.drop("first_delivery"),
        {tuple(row.values())[:-1] for row in rows},
    )


def test_weekly_sales_accepts_lines_within_grace_period_and_quarantines_others(
    spark, database, star
):
    weekly_sales = WeeklySales(database, star)
    sunday = "1/8/2023"
    future_line = make_order_line("A", sunday, delivered=date(2023, 1, 7))
    weekly_sales.merge(
        "first",
        create_df(
            spark,
            [future_line, make_order_line("B", sunday), make_order_line("C", "?")],
        ),
    )
    weekly_sales.merge(
        "second",
        create_df(
            spark,
            [
                make_order_line(str(day), sunday, delivered=date(2023, 1, day))
                for day in (30, 31)
            ],
        ),
    )
    assert_rows_equal(weekly_sales.read(), [(date(2023, 1, 2), "Testland", 2, 2, 2.0)])
    quarantined_df = weekly_sales.read_set_aside().select("transaction_no", "reason")
    assert_rows_equal(
        quarantined_df, [("A", "future"), ("C", "undated"), ("31", "late")]
    )
