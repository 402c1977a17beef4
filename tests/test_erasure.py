"""Tests for erasing the PII of inactive customers. All names and email addresses are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    create_df,
    inject_failure,
    make_order_line,
)
from tillhouse.plans import erasure
from tillhouse.plans.compaction import compact_raw_layer
from tillhouse.plans.star import dim_customers
from tillhouse.sources.filesystem import Journal
from tillhouse.sources.raw_layer import (
    LOAD_DATE_COLUMNS,
    stamp_load_date_from_delivery,
    write_raw,
)
from tillhouse.sources.tables import SCHEMAS

BEFORE = date(2022, 1, 14)
CUTOFF = date(2022, 1, 15)
BUYER = ("01", "Ada", "Active", "ada@example.test", 1)
CALLER = ("02", "Bo", "Active", None, 1)
LAPSED = ("1", "Cy", "Lapsed", "", 2)
UNKNOWN = (None, "Di", "Lapsed", None, 3)
EXPECTED = [
    *(
        ("raw_customers", *row, None)
        for row in (BUYER, CALLER, (None, None, None, None, 3))
    ),
    *[("raw_customers", "1", None, None, "erased", 2, None)] * 2,
    ("customer_deliveries", *CALLER, CUTOFF),
    ("customer_deliveries", "1", None, None, "erased", 2, BEFORE),
    ("dim_customers", *BUYER, None),
    ("dim_customers", "1", None, None, "erased", 2, None),
]


@pytest.fixture
def raw_root(spark, database, tmp_path):
    def create_raw_df(rows, table_name="customer_deliveries"):
        return stamp_load_date_from_delivery(
            create_df(spark, rows, SCHEMAS[table_name])
        )

    customers_df = create_raw_df(
        [(*row, BEFORE) for row in (BUYER, CALLER, LAPSED, LAPSED, UNKNOWN)]
    )
    lines = [
        make_order_line(customer=customer_no, price="n/a", delivered=CUTOFF)
        for customer_no in ("01", None)
    ]
    write_raw(
        create_raw_df(
            [*lines, make_order_line(customer="1", delivered=BEFORE)],
            "raw_transactions",
        ),
        f"{tmp_path}/transactions",
    )
    write_raw(
        create_raw_df([(*CALLER, CUTOFF), (*LAPSED, BEFORE)]),
        f"{tmp_path}/customer_deliveries",
    )
    write_raw(customers_df, f"{tmp_path}/customers")
    database.save_table(dim_customers(customers_df), "dim_customers", LOAD_DATE_COLUMNS)
    return str(tmp_path)


def test_erasure_removes_names_from_all_files_and_is_idempotent(
    spark, database, raw_root
):
    compact_raw_layer(spark, f"{raw_root}/customers")
    for _ in range(2):
        erasure.erase_inactive_customers(raw_root, database, CUTOFF)
        assert_rows_equal(erasure.read_customer_tables(raw_root, database), EXPECTED)
    files = [
        path
        for folder in (raw_root, database.location)
        for path in Path(folder).rglob("*.parquet")
    ]
    assert not [
        path
        for path in files
        if "Lapsed" in str(pq.ParquetFile(path).read().to_pylist())
    ]
    assert [table.name for table in spark.catalog.listTables(database.name)] == [
        "dim_customers"
    ]


def test_rerun_recovers_from_failure_after_original_files_are_deleted(
    database, raw_root, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            erasure, "write_raw", lambda df, path: write_raw(df.limit(1), path)
        )
        inject_failure(
            patch, Journal, "record", when=lambda _, entry: entry == "replaced"
        )
        with pytest.raises(SimulatedJobFailure):
            erasure.erase_inactive_customers(raw_root, database, CUTOFF)
    erasure.erase_inactive_customers(raw_root, database, CUTOFF)
    assert_rows_equal(erasure.read_customer_tables(raw_root, database), EXPECTED)
