"""Erase the PII (names and e-mails) of long-inactive customers from the raw layer and the customer dimension."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.placement import materialize, release
from tillhouse.operators.reshaping import union_by_name
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.filesystem import Journal
from tillhouse.sources.raw_layer import LOAD_DATE_COLUMNS, read_raw, write_raw
from tillhouse.sources.tables import CUSTOMER_SCHEMA, ORDER_LINE_SCHEMA

ERASED_EMAIL = "erased"

_REPLACED_MARKER = "replaced"


class _CustomerStore(NamedTuple):
    read: Callable[[], DataFrame]
    replace: Callable[[DataFrame], None]


def erase_inactive_customers(
    raw_root: str, silver: CatalogDatabase, cutoff: date
) -> None:
    """Set the names to null and mask the e-mail in every stored row whose customer is unknown or inactive.

    A customer is active if an order line (valid or not) or a customer delivery with their exact customer number was
    loaded on or after ``cutoff``. The raw layer holds ``transactions``, ``customers`` and ``customer_deliveries``.
    No rows are dropped and non-null e-mails stay non-null, so sales figures are unaffected.

    Each table's erased rows are first written to a staging table, which a journal tracks until the overwrite
    completes. An interrupted run resumes from the staging table. Nothing else may access the tables meanwhile.
    """
    stores = _customer_stores(raw_root, silver)
    journal = Journal(silver.spark, f"{raw_root}/_erasure")

    def commit_staged(table: str) -> None:
        stores[table].replace(
            silver.read_table(_staging_table_name(table)).hint(
                "rebalance", *LOAD_DATE_COLUMNS
            )
        )
        journal.record(_REPLACED_MARKER)
        silver.spark.sql(
            f"DROP TABLE {silver.qualified(_staging_table_name(table))} PURGE"
        )

    for pending_table in set(journal.notes()[-1:]) & set(stores):
        commit_staged(pending_table)
    recent_activity = (
        read_raw(silver.spark, f"{raw_root}/{folder}", schema, first=cutoff).select(
            "customer_no"
        )
        for folder, schema in (
            ("transactions", ORDER_LINE_SCHEMA),
            ("customer_deliveries", CUSTOMER_SCHEMA),
        )
    )
    active_customers = materialize(
        union_by_name(*recent_activity)
        .dropna()
        .distinct()
        .withColumn("active", F.lit(True))
    )
    for table, store in stores.items():
        silver.save_table(
            _erase_inactive_pii(store.read(), active_customers),
            _staging_table_name(table),
        )
        journal.record(table)
        commit_staged(table)
    release(active_customers)


def read_customer_tables(raw_root: str, silver: CatalogDatabase) -> DataFrame:
    """Return all stored customer rows with their ``table_name`` and, for deliveries, their ``delivery_date``."""
    tables = (
        store.read().withColumn("table_name", F.lit(name))
        for name, store in _customer_stores(raw_root, silver).items()
    )
    rows = union_by_name(*tables)
    delivery_date = F.when(
        F.col("table_name") == "customer_deliveries", F.make_date(*LOAD_DATE_COLUMNS)
    )
    attributes = rows.drop("table_name", *LOAD_DATE_COLUMNS).columns
    return rows.select("table_name", *attributes, delivery_date.alias("delivery_date"))


def _customer_stores(
    raw_root: str, silver: CatalogDatabase
) -> dict[str, _CustomerStore]:
    def make_raw_store(folder: str) -> _CustomerStore:
        path = f"{raw_root}/{folder}"
        return _CustomerStore(
            partial(read_raw, silver.spark, path, CUSTOMER_SCHEMA),
            partial(write_raw, path=path),
        )

    dimension = "dim_customers"
    return {
        "raw_customers": make_raw_store("customers"),
        "customer_deliveries": make_raw_store("customer_deliveries"),
        dimension: _CustomerStore(
            partial(silver.read_table, dimension),
            partial(silver.overwrite_table, table=dimension),
        ),
    }


def _staging_table_name(table: str) -> str:
    return f"tillhouse_erasing_{table}"


def _erase_inactive_pii(rows: DataFrame, active_customers: DataFrame) -> DataFrame:
    is_active, email = F.col("active"), F.col("email")
    masked_columns = {
        name: F.when(is_active, F.col(name)) for name in ("first_name", "last_name")
    }
    masked_columns["email"] = F.when(is_active, email).when(
        email.isNotNull(), ERASED_EMAIL
    )
    return (
        salted_lookup(rows, active_customers, "customer_no")
        .withColumns(masked_columns)
        .drop("active")
    )
