"""The product ranking and the four marts. Totals are exact decimals until they are published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import top_ranked, with_rank
from tillhouse.plans.star import Star

TOP_PRODUCTS_LIMIT = 5
PRODUCT_TOTAL_COLUMNS = ("product_no", "product_name", "total_sales", "total_quantity")


def line_totals() -> list[Column]:
    """Return the ``total_sales`` and ``total_quantity`` aggregates for order lines."""
    return [
        F.sum("amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def product_totals(star: Star) -> DataFrame:
    """Aggregate totals by country and product number. Sales with a null country form their own group."""
    return (
        star.with_country(star.lines, star.line_lookup)
        .groupBy("country", "product_no")
        .agg(*line_totals())
    )


def previous_and_current_product_totals(
    star: Star, known_then: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute product totals for the lines matching ``known_then`` and for all lines, in a single pass."""
    previous_aggs = (
        F.sum(F.when(known_then, F.col(name))).alias(f"{name}_then")
        for name in ("amount", "quantity")
    )
    lines = star.with_country(star.lines, star.line_lookup)
    totals = materialize(
        lines.groupBy("country", "product_no").agg(*line_totals(), *previous_aggs)
    )
    current = totals.drop("amount_then", "quantity_then")
    return (
        totals.filter("quantity_then > 0")
        .drop("total_sales", "total_quantity")
        .toDF(*current.columns),
        current,
    )


def sales_by_product(star: Star) -> DataFrame:
    """Return the product totals with each product's name (null if unknown)."""
    return star.with_product_name(product_totals(star)).select(
        "country", *PRODUCT_TOTAL_COLUMNS
    )


def product_ranking(product_sales: DataFrame) -> DataFrame:
    """Rank all products within their country by sales. Ties share a rank and leave a gap."""
    ranked = with_rank(product_sales, ["country"], "total_sales")
    return ranked.select(
        F.col("country").alias("country_name"),
        *PRODUCT_TOTAL_COLUMNS,
        F.col("rank").cast("int"),
    )


def top_products(ranking: DataFrame, k: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return each country's products with rank at most ``k``; ties can yield more than ``k`` rows."""
    return ranking.filter(F.col("rank") <= k).select(
        F.col("country_name").alias("country"), *PRODUCT_TOTAL_COLUMNS, "rank"
    )


def top_products_from_totals(
    star: Star, totals: DataFrame, k: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Compute :func:`top_products` directly from the totals, skipping ranks and name lookups for other products."""
    top_k = top_ranked(totals, ["country"], [F.desc("total_sales")], k)
    return star.with_product_name(top_k).select(
        "country", *PRODUCT_TOTAL_COLUMNS, "rank"
    )


def sales_by_country_year(star: Star) -> DataFrame:
    """Aggregate totals by sale year and known country. Unparseable dates are grouped under a null year."""
    return _sales_by_period(star, "year")


def monthly_sales(star: Star) -> DataFrame:
    """Aggregate totals by sale month and known country. Unparseable dates are grouped under a null month."""
    return _sales_by_period(star, "year", "month")


def customer_lifetime_value(lines: DataFrame) -> DataFrame:
    """Aggregate lifetime orders, units and sales per purchasing customer number, including unknown customers."""
    return lines.groupBy("customer_no").agg(
        F.count_distinct("transaction_no").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("amount").alias("total_sales"),
    )


def _sales_by_period(star: Star, *date_parts: str) -> DataFrame:
    # Pre-aggregate by customer to avoid join skew: even the largest account has only one row per period.
    period_columns = [date_part(F.col("sold_on"), part) for part in date_parts]
    per_customer = star.with_known_country(
        star.lines.groupBy("customer_no", *period_columns).agg(*line_totals())
    )
    return per_customer.groupBy(*date_parts, "country").agg(
        *sum_columns("total_sales", "total_quantity")
    )
