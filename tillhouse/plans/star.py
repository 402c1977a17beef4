"""Star schema: cleaning rules and join helpers for the fact and dimension tables.

The cleaning functions pass extra columns, such as the load or delivery date, through unchanged.
Strings are never trimmed or case-normalized, because case and leading zeros are significant in keys.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.functions.numbers import line_amount
from tillhouse.operators.cleaning import (
    cast_columns,
    dedup_by_key,
    filter_positive,
    require_fields,
)
from tillhouse.operators.joins import HotKeys, Lookup, lookup, salted_lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.reshaping import with_columns_once
from tillhouse.sources.tables import source_reader

LINE_KEYS = ("transaction_no", "customer_no", "product_no")
CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "country_id")

# Order numbers are not unique across customers, so orders need a composite key.
ORDER_KEY = ("customer_no", "transaction_no")


def dim_countries(raw: DataFrame) -> DataFrame:
    """Drop countries missing an ID or name, then deduplicate by ``country_id``."""
    return dedup_by_key(
        require_fields(raw, ["country_id", "country_name"]), ["country_id"]
    )


def dim_customers(raw: DataFrame) -> DataFrame:
    """Drop customers missing a number or email address, then deduplicate by ``customer_no``.

    Filtering first ensures that an incomplete row is never chosen over a complete one.
    """
    return dedup_by_key(filter_complete_customers(raw), ["customer_no"])


def dim_products(raw: DataFrame) -> DataFrame:
    """Drop products missing a number or name, then deduplicate by ``product_no``."""
    return dedup_by_key(
        require_fields(raw, ["product_no", "product_name"]), ["product_no"]
    )


def fact_transactions(raw: DataFrame) -> DataFrame:
    """Return valid order lines, excluding returns, free items and lines with missing keys.

    Duplicates are kept and dates are not validated.
    """
    return filter_positive(_parse_order_lines(raw), ["quantity", "price"])


def sales_and_returns(raw: DataFrame) -> DataFrame:
    """Return valid order lines plus returns (otherwise valid lines with a negative quantity)."""
    return filter_positive(_parse_order_lines(raw), ["price"]).filter(
        F.col("quantity") != 0
    )


def filter_complete_customers(raw: DataFrame) -> DataFrame:
    """Keep rows that have both a customer number and an email address."""
    return require_fields(raw, ["customer_no", "email"])


def _parse_order_lines(raw: DataFrame) -> DataFrame:
    """Drop order lines with missing keys and cast quantity and price to numbers (null if unparseable)."""
    return cast_columns(
        require_fields(raw, LINE_KEYS), {"quantity": "int", "price": "double"}
    )


def sale_lines(fact: DataFrame) -> DataFrame:
    """Add the parsed sale date ``sold_on`` (null if unparseable) and the exact ``amount`` to fact rows."""
    return fact.withColumns(
        {"sold_on": parse_sale_date(F.col("sale_date")), "amount": _amount()}
    )


def dated_sale_lines(fact: DataFrame) -> DataFrame:
    """Return the rows of :func:`sale_lines` that have a valid sale date."""
    parsed = with_columns_once(fact, {"sold_on": parse_sale_date(F.col("sale_date"))})
    return parsed.filter(F.col("sold_on").isNotNull()).withColumn("amount", _amount())


def order_sequence_number() -> Column:
    """Extract the numeric part of ``transaction_no``, which sources increment with each sale; null if absent."""
    return F.regexp_extract("transaction_no", "[0-9]{1,18}", 0).try_cast("bigint")


def _amount() -> Column:
    return line_amount(F.col("quantity"), F.col("price"))


# Maps each star schema table to its source name and cleaning function.
STAR_TABLES = {
    "dim_countries": ("countries", dim_countries),
    "dim_customers": ("customers", dim_customers),
    "dim_products": ("products", dim_products),
    "fact_transactions": ("transactions", fact_transactions),
}


class Star:
    """The fact table and its three dimensions, each loaded lazily by name through ``load_table``.

    Use ``Star(database.read_table)`` for the stored silver tables. ``line_lookup`` joins unaggregated lines to
    customers or products. It detects hot keys at most once, using ``raw_lines`` if the fact table still needs parsing.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        raw_lines: Callable[[], DataFrame] | None = None,
    ):
        self.table = cache(load_table)
        hot_keys = HotKeys(
            raw_lines or (lambda: self.fact), "customer_no", "product_no"
        )
        self.line_lookup: Lookup = partial(salted_lookup, hot=hot_keys, unique=True)

    @classmethod
    def from_sources(cls, read_source: Callable[[str], DataFrame]) -> "Star":
        """Build a star schema that cleans the raw sources on demand."""

        def build_table(table_name: str) -> DataFrame:
            source, transform = STAR_TABLES[table_name]
            return transform(read_source(source))

        return cls(build_table, partial(read_source, "transactions"))

    @classmethod
    def from_extracts(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Build a star schema that cleans Parquet extracts on demand. Order lines keep their ``delivery_date``."""
        return cls.from_sources(source_reader(spark, data_dir))

    def materialized(self) -> "Star":
        """Return a copy that materializes each table once, for reuse across batches."""
        return Star(lambda name: materialize(self.table(name)))

    def around(self, raw_lines: DataFrame) -> "Star":
        """Return a copy with the same dimensions and a fact table built from ``raw_lines``, e.g. a single batch."""
        fact = fact_transactions(raw_lines)
        return Star(
            lambda name: fact if name == "fact_transactions" else self.table(name),
            lambda: raw_lines,
        )

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_transactions")

    @property
    def lines(self) -> DataFrame:
        return sale_lines(self.fact)

    @property
    def dated_lines(self) -> DataFrame:
        return dated_sale_lines(self.fact)

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customers").select("customer_no", *CUSTOMER_ATTRIBUTES)

    @property
    def countries(self) -> DataFrame:
        return self.table("dim_countries").select(
            "country_id", F.col("country_name").alias("country")
        )

    @property
    def products(self) -> DataFrame:
        return self.table("dim_products").select("product_no", "product_name")

    def with_customer(self, df: DataFrame, join: Lookup = lookup) -> DataFrame:
        """Add customer attributes and ``country`` by joining on ``customer_no``; null where unmatched.

        In all ``with_*`` methods, pass ``line_lookup`` as ``join`` when ``df`` holds unaggregated order lines.
        """
        return lookup(
            join(df, self.customers, "customer_no"), self.countries, "country_id"
        )

    def with_country(self, df: DataFrame, join: Lookup = lookup) -> DataFrame:
        """Add only the customer's ``country``; null where unmatched."""
        customer_countries = self.customers.select("customer_no", "country_id")
        return lookup(
            join(df, customer_countries, "customer_no"), self.countries, "country_id"
        ).drop("country_id")

    def with_known_country(self, df: DataFrame, join: Lookup = lookup) -> DataFrame:
        """Add the customer's ``country`` and drop rows where it is null."""
        return self.with_country(df, join).filter(F.col("country").isNotNull())

    def with_product_name(self, df: DataFrame, join: Lookup = lookup) -> DataFrame:
        """Add ``product_name`` by joining on ``product_no``; null where unmatched."""
        return join(df, self.products, "product_no")


def enrich_sales(star: Star) -> DataFrame:
    """Enrich fact rows with sale date, product name, country and amount, without dropping or duplicating rows.

    Each join to a large dimension shuffles the lines, so the country name and amount are added after those joins.
    """
    lines = star.line_lookup(
        star.lines, star.customers.select("customer_no", "country_id"), "customer_no"
    )
    lines = lookup(
        star.with_product_name(lines, star.line_lookup), star.countries, "country_id"
    )
    return lines.withColumn("amount", _amount()).select(
        "transaction_no",
        "sold_on",
        "product_no",
        "product_name",
        "customer_no",
        "country_id",
        "country",
        "quantity",
        "price",
        "amount",
    )
