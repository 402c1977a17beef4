"""Data quality queries that run on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import changed_rows
from tillhouse.operators.reshaping import decimals_to_double
from tillhouse.plans.extracts import EXTRACT_DATE, create_silver_database
from tillhouse.plans.gold import CUSTOMER_MART, MONTHLY_MART, YEARLY_MART, build_gold
from tillhouse.plans.marts import (
    top_products_from_totals,
    previous_and_current_product_totals,
)
from tillhouse.plans.star import Star, sales_and_returns
from tillhouse.quality import (
    completeness,
    keys,
    lines,
    profile,
    quarantine,
    reconcile,
    repairs,
)
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.sources.tables import read_extract, source_reader


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the order lines rejected from the fact table and return them with their rejection reasons."""
    database = CatalogDatabase.in_scratch(spark, "silver")
    quarantine.split_transactions(
        read_extract(spark, data_dir, "raw_transactions"), database, EXTRACT_DATE
    )
    return database.read_table(quarantine.QUARANTINE_TABLE)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that are missing from their dimension, with the cause and the affected sales."""
    return decimals_to_double(keys.orphan_keys(source_reader(spark, data_dir)))


def key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest known keys for misformatted customer and product numbers, with the recoverable sales."""
    return decimals_to_double(repairs.key_repairs(Star.from_extracts(spark, data_dir)))


def sale_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unparseable or implausible sale dates."""
    return decimals_to_double(
        repairs.sale_date_repairs(Star.from_extracts(spark, data_dir).lines)
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each source file and flag those whose rows conflict."""
    return keys.dimension_conflicts(source_reader(spark, data_dir))


def repeated_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines in the fact table and the amount by which they inflate sales."""
    return decimals_to_double(
        lines.repeated_sale_lines(Star.from_extracts(spark, data_dir).fact)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each delivery's sales arrive and how many reported months they restate."""
    return decimals_to_double(
        lines.late_arrivals(Star.from_extracts(spark, data_dir).lines)
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's sales as of every delivery, to show when its total stabilizes."""
    return decimals_to_double(
        lines.monthly_restatements(Star.from_extracts(spark, data_dir).dated_lines)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price differs from the product's median by more than a factor of five."""
    return decimals_to_double(
        lines.price_outliers(Star.from_extracts(spark, data_dir).fact)
    )


def monthly_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales as reported and after adjusting for duplicates, price errors and returns."""
    raw = read_extract(spark, data_dir, "raw_transactions")
    return decimals_to_double(lines.monthly_sales_corrections(sales_and_returns(raw)))


def missing_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each order number sequence and report whether the sequence is otherwise contiguous."""
    return completeness.missing_order_numbers(
        read_extract(spark, data_dir, "raw_transactions")
    )


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's volume and invalid row rates, flagging anomalous or missing deliveries."""
    return completeness.delivery_health(
        read_extract(spark, data_dir, "raw_transactions")
    )


def top_products_changes(
    spark: SparkSession, data_dir: str, since: date = date(2023, 12, 1)
) -> DataFrame:
    """Return the top product rows inserted, updated or deleted by deliveries on or after ``since``."""
    star = Star.from_extracts(spark, data_dir)
    snapshots = previous_and_current_product_totals(
        star, known_then=F.col("delivery_date") < since
    )
    old, new = (
        top_products_from_totals(star, totals).drop("product_name")
        for totals in snapshots
    )
    return decimals_to_double(changed_rows(old, new, ["country", "product_no"]))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sales source column: nulls, distinct values, padding, lengths and most frequent value."""
    read_source = source_reader(spark, data_dir)
    return profile.profile_columns(
        {f"raw_{name}": read_source(name).drop("delivery_date") for name in LAYOUTS}
    )


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and reconcile the ranking and marts against the fact table by country."""
    silver = create_silver_database(spark, data_dir)
    sink = CatalogDatabase.in_scratch(spark, "gold")
    build_gold(silver, sink, [YEARLY_MART, MONTHLY_MART, CUSTOMER_MART])
    return reconcile.reconcile_marts(silver, sink)
