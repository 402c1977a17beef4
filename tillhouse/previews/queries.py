"""Queries that each run one transformation on a directory of extracts and are named after that transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, numbers, text
from tillhouse.operators import cleaning, counting, reshaping
from tillhouse.operators.reshaping import decimals_to_double
from tillhouse.plans.star import LINE_KEYS, Star
from tillhouse.registers.harmonize import (
    FLAT_CONSTANTS,
    FLAT_DROP_COLUMNS,
    FLAT_RENAMES,
    NESTED_PATHS,
)
from tillhouse.sources import raw_layer
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.sources.tables import read_extract, source_reader


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each sales source before cleaning."""
    read_source = source_reader(spark, data_dir)
    counts = (
        counting.row_count(read_source(name)).select(
            F.lit(name).alias("source_name"), "*"
        )
        for name in LAYOUTS
    )
    return reshaping.union_by_name(*counts)


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add load date partition columns, derived from ``delivery_date``, to the raw order lines."""
    return raw_layer.stamp_load_date(
        read_extract(spark, data_dir, "raw_transactions"), F.col("delivery_date")
    )


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines that have all three keys."""
    return cleaning.require_fields(
        read_extract(spark, data_dir, "raw_transactions"), LINE_KEYS
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order lines with quantity and price cast to numbers (null if unparseable)."""
    lines = read_extract(spark, data_dir, "raw_transactions")
    return cleaning.cast_columns(lines, {"quantity": "int", "price": "double"})


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a positive quantity and price, including those with missing keys."""
    return cleaning.filter_positive(
        cast_columns(spark, data_dir), ["quantity", "price"]
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by ``customer_no``, including those that cleaning drops for a missing email address."""
    return cleaning.dedup_by_key(
        read_extract(spark, data_dir, "raw_customers"), ["customer_no"]
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer file with all customer deliveries. Rows from the file have a null delivery date."""
    extracts = (
        read_extract(spark, data_dir, name)
        for name in ("raw_customers", "customer_deliveries")
    )
    return reshaping.union_by_name(*extracts, fill_missing=True)


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``sale_date`` string with its line count and parsed date, year and month."""
    by_raw_date = read_extract(spark, data_dir, "raw_transactions").groupBy("sale_date")
    parsed_date = dates.parse_sale_date(F.col("sale_date"))
    date_parts = (dates.date_part(parsed_date, part) for part in ("year", "month"))
    return by_raw_date.agg(
        F.count("*").alias("line_count"), parsed_date.alias("sold_on"), *date_parts
    )


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quantity and price pair in the fact table with its line count and per-line amount."""
    by_quantity_price = Star.from_extracts(spark, data_dir).fact.groupBy(
        "quantity", "price"
    )
    amount = numbers.line_amount(F.col("quantity"), F.col("price"))
    return decimals_to_double(
        by_quantity_price.agg(F.count("*").alias("line_count"), amount.alias("amount"))
    )


def sales_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact rows with customer attributes, which are null for unmatched customers."""
    star = Star.from_extracts(spark, data_dir)
    return star.with_customer(star.fact, star.line_lookup)


def sales_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a matching country. The yearly and monthly marts include only these rows."""
    star = Star.from_extracts(spark, data_dir)
    return star.with_known_country(star.fact, star.line_lookup)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the flat register's columns, drop its source metadata columns and add its county."""
    register = read_extract(spark, data_dir, "registry_flat")
    return reshaping.conform_columns(
        register, FLAT_RENAMES, FLAT_DROP_COLUMNS, FLAT_CONSTANTS
    )


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested register's string fields into top-level columns."""
    register = read_extract(spark, data_dir, "registry_nested")
    return reshaping.flatten_fields(
        reshaping.select_as(
            register, {"recordid": "recordid", "fields": "record_fields"}
        ),
        NESTED_PATHS,
        ["fields"],
    )


def split_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct type description in the nested register with its record count and extracted type."""
    descriptions = read_extract(spark, data_dir, "registry_nested").select(
        "record_fields.type_description"
    )
    type_token = text.split_token(F.col("type_description"), " - ", 1)
    return descriptions.groupBy("type_description").agg(
        F.count("*").alias("record_count"), type_token.alias("type")
    )
