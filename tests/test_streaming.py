from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    inject_failure,
    make_order_line,
)
from tillhouse.incremental.marts import CustomerLifetime
from tillhouse.sources.tables import SCHEMAS
from tillhouse.sources.versioned import KeyedTable
from tillhouse.streaming.arrivals import Inbox, start_merge_stream
from tillhouse.streaming.fact import StreamedFact


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(spark, f"{tmp_path}/inbox", files_per_batch=1)


def write_input_batch(source, batch_name, *rows):
    pq.write_table(
        create_arrow_table(rows, SCHEMAS["raw_transactions"]),
        f"{source.folder}/{batch_name}.parquet",
    )


def test_fact_and_quarantine_writes_are_exactly_once_after_failure(
    spark, inbox, tmp_path
):
    fact = StreamedFact(spark, f"{tmp_path}/tables")
    write_input_batch(
        inbox,
        "first",
        make_order_line("A"),
        make_order_line("A"),
        make_order_line("free", price="0"),
    )
    fact.follow(inbox).awaitTermination()
    # Simulate a corrupt file, which fails the batch until a valid file replaces it.
    (tmp_path / "inbox/second.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        fact.follow(inbox).awaitTermination()
    write_input_batch(
        inbox,
        "second",
        make_order_line("B", day="?", delivered=date(2023, 2, 6)),
        make_order_line(None),
    )
    fact.follow(inbox).awaitTermination()
    assert_rows_equal(
        fact.read().select("transaction_no", "month", "day"),
        [("A", 1, 9), ("A", 1, 9), ("B", 2, 6)],
    )
    rejected_df = fact.read_quarantine().select("transaction_no", "reason")
    assert_rows_equal(
        rejected_df, [("free", "price_not_positive"), (None, "missing_key")]
    )


def test_stream_writes_both_tables_in_one_pass_and_quarantines_raw_values(
    spark, inbox, tmp_path
):
    fact = StreamedFact(spark, f"{tmp_path}/tables")
    invalid_row = make_order_line("B", price="4,50")
    write_input_batch(inbox, "first", make_order_line("A", price=" 2.50 "), invalid_row)
    query = fact.follow(inbox)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert_rows_equal(fact.read().select("transaction_no", "price"), [("A", 2.5)])
    assert_rows_equal(fact.read_quarantine(), [(*invalid_row, "unreadable_price")])


def test_stream_failure_between_table_writes_does_not_double_count(
    inbox, database, monkeypatch
):
    write_input_batch(inbox, "first", make_order_line("A", "1/5/2023"))
    start_merge_stream(inbox, CustomerLifetime(database)).awaitTermination()
    write_input_batch(
        inbox, "second", make_order_line("A", "1/2/2023"), make_order_line("B", "?")
    )
    inject_failure(monkeypatch, KeyedTable, "merge")
    with pytest.raises(StreamingQueryException):
        start_merge_stream(inbox, CustomerLifetime(database)).awaitTermination()
    write_input_batch(inbox, "third", make_order_line("B", "1/7/2023"))
    start_merge_stream(inbox, CustomerLifetime(database)).awaitTermination()
    customers_df = CustomerLifetime(database).read().drop("last_delivery")
    assert_rows_equal(
        customers_df, [("C1", 2, 4, 4.0, date(2023, 1, 2), date(2023, 1, 7))]
    )


def test_batches_are_merged_with_adaptive_execution_enabled(inbox, tmp_path):
    class SpySink:
        folder = str(tmp_path)
        adaptive = None

        def merge(self, batch_id, batch_df):
            self.adaptive = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")

    write_input_batch(inbox, "first", make_order_line())
    start_merge_stream(inbox, spy := SpySink()).awaitTermination()
    assert spy.adaptive == "true"
