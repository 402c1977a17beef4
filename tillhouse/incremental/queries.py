"""Customer history and point-in-time sales queries on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import customers
from tillhouse.operators.reshaping import decimals_to_double
from tillhouse.plans.star import Star
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.tables import read_extract


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 table of customer versions and their validity periods."""
    database = CatalogDatabase.in_scratch(spark, "silver")
    database.save_table(_load_customer_history(spark, data_dir), "customer_history")
    return database.read_table("customer_history")


def sales_by_country_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales by the customer's country as of the sale date."""
    star = Star.from_extracts(spark, data_dir)
    return decimals_to_double(
        customers.compute_sales_by_country_at_sale_time(
            star, _load_customer_history(spark, data_dir)
        )
    )


def _load_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = read_extract(spark, data_dir, "customer_deliveries")
    return customers.customer_history(
        Star.from_extracts(spark, data_dir).customers, deliveries
    )
