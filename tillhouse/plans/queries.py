"""Queries that build warehouse tables and marts from a directory of extracts, using run-scoped databases."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.reshaping import decimals_to_double
from tillhouse.plans import gold, marts, silver, star
from tillhouse.plans.extracts import (
    land_extracts,
    create_ranking_database,
    create_silver_database,
    create_star_database,
)
from tillhouse.plans.star import Star
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.relational import RelationalDatabase

_SALES_BY_COUNTRY_TABLES = ("fact_transactions", "dim_customers", "dim_countries")


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the country dimension: one row per country ID, with a non-null name."""
    return create_star_database(spark, data_dir, ["dim_countries"]).read_table(
        "dim_countries"
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension: one row per customer with an email address."""
    return create_star_database(spark, data_dir, ["dim_customers"]).read_table(
        "dim_customers"
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension: one row per product number, with a non-null name."""
    return create_star_database(spark, data_dir, ["dim_products"]).read_table(
        "dim_products"
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: order lines with non-null keys and a positive quantity and price."""
    return create_star_database(spark, data_dir, ["fact_transactions"]).read_table(
        "fact_transactions"
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines enriched with sale date, product name, country and amount."""
    return decimals_to_double(star.enrich_sales(Star.from_extracts(spark, data_dir)))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity by product and country."""
    return decimals_to_double(
        marts.sales_by_product(Star.from_extracts(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country without writing any tables."""
    star_schema = Star.from_extracts(spark, data_dir)
    return decimals_to_double(
        marts.top_products_from_totals(star_schema, marts.product_totals(star_schema))
    )


def sales_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity by year and country without writing any tables."""
    return decimals_to_double(
        marts.sales_by_country_year(Star.from_extracts(spark, data_dir))
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity by month and country without writing any tables."""
    return decimals_to_double(marts.monthly_sales(Star.from_extracts(spark, data_dir)))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, quantity and sales by customer without writing any tables."""
    return decimals_to_double(
        marts.customer_lifetime_value(Star.from_extracts(spark, data_dir).lines)
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking of all products within each country."""
    return create_ranking_database(spark, data_dir).read_table(silver.RANKING_TABLE)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts, build the silver layer and return control totals for its five tables."""
    database = CatalogDatabase.in_scratch(spark, "silver")
    silver.build_silver(land_extracts(spark, data_dir), database)
    return silver.summarize_silver(database)


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of the five best-selling products per country."""
    return _published(create_ranking_database(spark, data_dir), gold.TOP_PRODUCTS_MART)


def gold_sales_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of sales and quantity by year and country."""
    return _published(
        create_star_database(spark, data_dir, _SALES_BY_COUNTRY_TABLES),
        gold.YEARLY_MART,
    )


def gold_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of sales and quantity by month and country."""
    return _published(
        create_star_database(spark, data_dir, _SALES_BY_COUNTRY_TABLES),
        gold.MONTHLY_MART,
    )


def gold_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart of orders, quantity and sales by customer."""
    return _published(
        create_star_database(spark, data_dir, ["fact_transactions"]), gold.CUSTOMER_MART
    )


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four marts to the relational database and return their control totals."""
    sink = RelationalDatabase.from_session_or_embedded(spark)
    gold.build_gold(create_silver_database(spark, data_dir), sink)
    return gold.summarize_gold(sink)


def read_published_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly mart to the relational database and read it back in four partitions by year."""
    sink = RelationalDatabase.from_session_or_embedded(spark)
    sink.save_table(monthly_sales(spark, data_dir), gold.MONTHLY_MART)
    return sink.read_in_slices(
        gold.MONTHLY_MART, "year", lowest=2021, highest=2023, slices=4
    )


def _published(database: CatalogDatabase, mart: str) -> DataFrame:
    sink = CatalogDatabase.in_scratch(database.spark, "gold")
    gold.MARTS[mart](database, sink)
    return sink.read_table(mart)
