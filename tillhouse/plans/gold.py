"""Compute the marts from the stored silver tables and publish them."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.placement import run_concurrently
from tillhouse.operators.reshaping import decimals_to_double, union_by_name
from tillhouse.plans import marts
from tillhouse.plans.silver import RANKING_TABLE, control_totals
from tillhouse.plans.star import Star
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.relational import RelationalDatabase

Sink = CatalogDatabase | RelationalDatabase

TOP_PRODUCTS_MART = "gold_top_products"
YEARLY_MART = "gold_sales_country_year"
MONTHLY_MART = "gold_monthly_sales"
CUSTOMER_MART = "gold_customer_lifetime_value"

# The union of all mart columns.
MART_COLUMNS = (
    *("year", "month", "country", "product_no", "product_name", "customer_no"),
    *("rank", "total_orders", "total_quantity", "total_sales"),
)


def publish_top_products(silver: CatalogDatabase, sink: Sink) -> None:
    """Overwrite the mart of the top five products per country, using the stored ranking."""
    sink.save_table(
        marts.top_products(silver.read_table(RANKING_TABLE)), TOP_PRODUCTS_MART
    )


def publish_yearly_sales(silver: CatalogDatabase, sink: Sink) -> None:
    """Overwrite the mart of sales per year and country."""
    sink.save_table(
        decimals_to_double(marts.sales_by_country_year(Star(silver.read_table))),
        YEARLY_MART,
    )


def publish_monthly_sales(silver: CatalogDatabase, sink: Sink) -> None:
    """Overwrite the mart of sales per month and country."""
    sink.save_table(
        decimals_to_double(marts.monthly_sales(Star(silver.read_table))), MONTHLY_MART
    )


def publish_customer_lifetime(silver: CatalogDatabase, sink: Sink) -> None:
    """Overwrite the mart of orders, units and sales per customer."""
    sink.save_table(
        decimals_to_double(
            marts.customer_lifetime_value(Star(silver.read_table).lines)
        ),
        CUSTOMER_MART,
    )


# Maps each mart's table name to the job that publishes it.
MARTS: dict[str, Callable[[CatalogDatabase, Sink], None]] = {
    TOP_PRODUCTS_MART: publish_top_products,
    YEARLY_MART: publish_yearly_sales,
    MONTHLY_MART: publish_monthly_sales,
    CUSTOMER_MART: publish_customer_lifetime,
}


def build_gold(
    silver: CatalogDatabase, sink: Sink, mart_names: Iterable[str] = MARTS
) -> None:
    """Rebuild the given marts concurrently (all four by default)."""
    run_concurrently(
        silver.spark,
        [partial(MARTS[mart], silver, sink) for mart in dict.fromkeys(mart_names)],
    )


def summarize_gold(sink: Sink, mart_names: Iterable[str] = MARTS) -> DataFrame:
    """Return control totals for the published marts."""
    return control_totals({mart: sink.read_table(mart) for mart in mart_names}, "mart")


def read_all_marts(sink: Sink) -> DataFrame:
    """Union all published marts. Columns that do not belong to a row's ``mart`` are null."""
    rows = union_by_name(
        *(sink.read_table(mart).withColumn("mart", F.lit(mart)) for mart in MARTS),
        fill_missing=True
    )
    return rows.select("mart", *MART_COLUMNS)
