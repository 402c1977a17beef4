"""Quarantine order lines that fail fact table validation, so that none are silently dropped."""

import operator
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_double, parse_int
from tillhouse.operators.placement import run_concurrently
from tillhouse.operators.reshaping import with_columns_once
from tillhouse.plans.star import LINE_KEYS, fact_transactions
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.raw_layer import LOAD_DATE_COLUMNS, stamp_load_date

QUARANTINE_TABLE = "quarantine_transactions"


def validate_lines(raw: DataFrame) -> DataFrame:
    """Add ``parsed_quantity``, ``parsed_price`` and ``reason``, the first failed validation rule (null if valid)."""
    parsed_columns = {
        "parsed_quantity": parse_int(F.col("quantity")),
        "parsed_price": parse_double(F.col("price")),
    }
    quantity, price = map(F.col, parsed_columns)
    reason = (
        F.when(
            reduce(operator.or_, (F.col(key).isNull() for key in LINE_KEYS)),
            "missing_key",
        )
        .when(quantity.isNull(), "unreadable_quantity")
        .when(price.isNull(), "unreadable_price")
        .when(quantity <= 0, "quantity_not_positive")
        .when(price <= 0, "price_not_positive")
    )
    return with_columns_once(raw, parsed_columns).withColumn("reason", reason)


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation rule each line fails (null if valid)."""
    return validate_lines(raw).select(*raw.columns, "reason")


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their original values and rejection ``reason``."""
    return with_rejection_reason(raw).filter(F.col("reason").isNotNull())


def split_transactions(
    raw: DataFrame, database: CatalogDatabase, load_date: date
) -> None:
    """Overwrite the fact and quarantine tables, then verify that their combined row count matches the input."""
    valid_lines = stamp_load_date(
        fact_transactions(raw.drop("delivery_date")), load_date
    )
    database.create()
    run_concurrently(
        database.spark,
        [
            partial(
                database.save_table, valid_lines, "fact_transactions", LOAD_DATE_COLUMNS
            ),
            partial(database.save_table, rejected_lines(raw), QUARANTINE_TABLE),
        ],
    )
    input_count = raw.count()
    output_count = (
        database.read_table("fact_transactions").count()
        + database.read_table(QUARANTINE_TABLE).count()
    )
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} order lines came in, but the fact and the quarantine hold {output_count}"
        )
