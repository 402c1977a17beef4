"""Marts updated incrementally from batches of raw order lines.

Late-arriving lines are added to the period of their sale date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.reshaping import decimals_to_double, union_by_name
from tillhouse.plans.marts import (
    PRODUCT_TOTAL_COLUMNS,
    TOP_PRODUCTS_LIMIT,
    top_products_from_totals,
    line_totals,
    product_totals,
    sum_columns,
)
from tillhouse.plans.star import (
    ORDER_KEY,
    Star,
    fact_transactions,
    order_sequence_number,
    sale_lines,
)
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.versioned import SMALL_BUCKET_COUNT, AppendTable, KeyedTable

_TOTALS_SCHEMA = f"total_sales {MONEY_TYPE}, total_quantity bigint"


class MonthlySales:
    """Sales and quantity per month and known country, with the latest contributing delivery date.

    Countries come from the dimensions of ``star``; its fact table is not used.
    """

    def __init__(self, database: CatalogDatabase, star: Star):
        schema = (
            f"year int, month int, country string, {_TOTALS_SCHEMA}, last_delivery date"
        )
        self._months = KeyedTable(
            database,
            "monthly_sales",
            schema,
            ["year", "month", "country"],
            SMALL_BUCKET_COUNT,
        )
        self._star = star
        self.folder = self._months.folder

    def merge(self, batch_id: str, raw_lines: DataFrame) -> None:
        month_columns = [
            date_part(F.col("sold_on"), "year"),
            date_part(F.col("sold_on"), "month"),
        ]
        customer_totals = sale_lines(fact_transactions(raw_lines)).groupBy(
            "customer_no", *month_columns
        )
        customer_totals = customer_totals.agg(
            *line_totals(), F.max("delivery_date").alias("last_delivery")
        )
        self._months.merge(
            batch_id, self._star.with_known_country(customer_totals), self._add_up
        )

    def read(self) -> DataFrame:
        return decimals_to_double(self._months.read())

    def _add_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._months.keys).agg(
            *sum_columns("total_sales", "total_quantity"),
            F.max("last_delivery").alias("last_delivery"),
        )


class CustomerLifetime:
    """Order count, quantity, sales, first and last purchase dates and last delivery date per customer.

    Processed order keys are also stored, so an order that spans multiple batches is counted once.
    """

    def __init__(self, database: CatalogDatabase):
        schema = (
            f"customer_no string, total_orders bigint, total_quantity bigint, total_sales {MONEY_TYPE},"
            " first_sold_on date, last_sold_on date, last_delivery date"
        )
        self._customers = KeyedTable(
            database, "customer_lifetime", schema, ["customer_no"]
        )
        order_schema = "customer_no string, transaction_no string"
        self._orders = AppendTable(
            database,
            "counted_orders",
            order_schema,
            ORDER_KEY,
            locator=order_sequence_number(),
        )
        self.folder = self._customers.folder

    def merge(self, batch_id: str, raw_lines: DataFrame) -> None:
        self.merge_fact(batch_id, fact_transactions(raw_lines))

    def merge_fact(self, batch_id: str, fact: DataFrame) -> None:
        """Merge a batch like :meth:`merge`, but from lines that are already typed and validated."""
        lines = sale_lines(fact)
        new_orders = self._orders.append_new(
            batch_id, lines.select(*ORDER_KEY).distinct()
        )
        new_orders = new_orders.select("customer_no", F.lit(1).alias("total_orders"))
        sales = lines.select(
            "customer_no",
            F.lit(0).alias("total_orders"),
            F.col("quantity").alias("total_quantity"),
            F.col("amount").alias("total_sales"),
            F.col("sold_on").alias("first_sold_on"),
            F.col("sold_on").alias("last_sold_on"),
            F.col("delivery_date").alias("last_delivery"),
        )
        self._customers.merge(
            batch_id, union_by_name(sales, new_orders, fill_missing=True), self._add_up
        )

    def read(self) -> DataFrame:
        return decimals_to_double(self._customers.read())

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_no").agg(
            *sum_columns("total_orders", "total_quantity", "total_sales"),
            F.min("first_sold_on").alias("first_sold_on"),
            F.max("last_sold_on").alias("last_sold_on"),
            F.max("last_delivery").alias("last_delivery"),
        )


class TopProducts:
    """Each country's ``k`` best-selling products, backed by running totals of all products.

    Countries and product names come from the dimensions of ``star``; its fact table is not used.
    """

    def __init__(
        self, database: CatalogDatabase, star: Star, k: int = TOP_PRODUCTS_LIMIT
    ):
        totals_schema = f"country string, product_no string, {_TOTALS_SCHEMA}"
        self._totals = KeyedTable(
            database, "product_totals", totals_schema, ["country", "product_no"]
        )
        self._top = KeyedTable(
            database,
            "top_products",
            f"{totals_schema}, product_name string, rank int",
            ["country"],
        )
        self._star = star
        self._k = k
        self.folder = self._top.folder

    def merge(self, batch_id: str, raw_lines: DataFrame) -> None:
        updated_totals = self._totals.merge(
            batch_id, product_totals(self._star.around(raw_lines)), self._add_up
        )

        def rerank_products(current_top: DataFrame) -> DataFrame:
            # Totals only increase, so only the current top k and products sold in this batch can make the top k.
            candidates = updated_totals.unionByName(
                current_top.select(*updated_totals.columns)
            ).groupBy(*self._totals.keys)
            candidates = candidates.agg(
                *(F.max(name).alias(name) for name in ("total_sales", "total_quantity"))
            )
            return top_products_from_totals(self._star, candidates, self._k)

        self._top.revise(batch_id, rerank_products)

    def read(self) -> DataFrame:
        return decimals_to_double(
            self._top.read().select("country", *PRODUCT_TOTAL_COLUMNS, "rank")
        )

    def _add_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._totals.keys).agg(
            *sum_columns("total_sales", "total_quantity")
        )
