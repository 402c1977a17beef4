"""Analytics queries that run on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, orders, periods, products, returns
from tillhouse.operators.reshaping import decimals_to_double, union_by_name
from tillhouse.plans.extracts import EXTRACT_DATE
from tillhouse.plans.marts import monthly_sales
from tillhouse.plans.star import Star
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.tables import read_extract


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, orders and customers by country, year and month, including subtotals and grand totals."""
    return decimals_to_double(
        periods.compute_sales_rollup(Star.from_extracts(spark, data_dir))
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales per country, with growth rates and year-to-date sales."""
    return decimals_to_double(
        periods.compute_monthly_sales_growth(
            monthly_sales(Star.from_extracts(spark, data_dir))
        )
    )


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's yearly sales change into price, volume, new-product and lost-product effects."""
    return decimals_to_double(
        periods.compute_sales_bridge(Star.from_extracts(spark, data_dir))
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per country, with rolling sales totals and active customer counts."""
    return decimals_to_double(
        periods.compute_daily_sales_trend(Star.from_extracts(spark, data_dir))
    )


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales per country and month, with their prior-month rank."""
    return decimals_to_double(
        periods.get_monthly_top_products(Star.from_extracts(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return decimals_to_double(
        products.classify_products_abc(Star.from_extracts(spark, data_dir).lines)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its sales."""
    return products.build_product_price_history(
        Star.from_extracts(spark, data_dir).dated_lines
    )


def dormant_products(
    spark: SparkSession, data_dir: str, report_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return catalogue products that have never sold or have not sold for more than 180 days."""
    return products.dormant_products(Star.from_extracts(spark, data_dir), report_date)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of all order lines, with estimated counts."""
    return products.approx_best_sellers(Star.from_extracts(spark, data_dir).fact)


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate product names, which suggest one item is listed under several product numbers."""
    return products.find_similar_product_names(
        Star.from_extracts(spark, data_dir).products
    )


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales and the return rate for each product."""
    return decimals_to_double(
        returns.compute_net_sales_after_returns(
            read_extract(spark, data_dir, "raw_transactions")
        )
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before the return date."""
    return returns.match_returns_to_sales(
        read_extract(spark, data_dir, "raw_transactions")
    )


def order_value_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and upper percentiles of order value per country."""
    return decimals_to_double(
        orders.compute_order_value_statistics(_orders(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per country."""
    return orders.approx_order_value_quantiles(_orders(spark, data_dir))


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of orders, stratified by country, with sampling weights."""
    return decimals_to_double(orders.sample_orders(_orders(spark, data_dir)))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by sales per country, with their share of country sales."""
    return decimals_to_double(
        customers.get_top_customers_by_country(Star.from_extracts(spark, data_dir))
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, report_date: date = EXTRACT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    measures = customers.compute_rfm_measures(
        Star.from_extracts(spark, data_dir).dated_lines, report_date
    )
    return decimals_to_double(customers.compute_rfm_scores(measures))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative customer value by month of first purchase."""
    return decimals_to_double(
        customers.compute_cohort_retention(
            Star.from_extracts(spark, data_dir).dated_lines
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer numbers by shared email address, with lifetime sales per cluster."""
    extracts = (
        read_extract(spark, data_dir, name)
        for name in ("raw_customers", "customer_deliveries")
    )
    accounts = union_by_name(*(df.select("customer_no", "email") for df in extracts))
    return decimals_to_double(
        customers.resolve_customer_identities(
            accounts, Star.from_extracts(spark, data_dir).lines
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per country by month and year from stored monthly sketches."""
    database = CatalogDatabase.in_scratch(spark, "gold")
    database.save_table(
        customers.build_monthly_customer_sketches(Star.from_extracts(spark, data_dir)),
        "customer_sketches",
    )
    return customers.approx_active_customers(database.read_table("customer_sketches"))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.aggregate_orders_with_country(Star.from_extracts(spark, data_dir))
