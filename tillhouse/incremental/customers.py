"""Customer dimension upserts, SCD Type 2 history and point-in-time sales reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part
from tillhouse.operators.cleaning import dedup_by_key, first_row
from tillhouse.operators.joins import as_of_join, lookup
from tillhouse.plans.marts import line_totals, sum_columns
from tillhouse.plans.star import CUSTOMER_ATTRIBUTES, Star, filter_complete_customers
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.tables import CUSTOMER_SCHEMA
from tillhouse.sources.versioned import KeyedTable

_START = "start"


class CustomerDimension:
    """Persisted customer dimension, upserted from deliveries of full customer records.

    The record with the latest delivery date is kept for each customer, with ties broken as in the cleaning
    job, so the result does not depend on batch order. Customers are never deleted.
    """

    def __init__(self, database: CatalogDatabase):
        original_type = "struct<first_name: string, last_name: string, email: string, country_id: bigint>"
        schema = f"{CUSTOMER_SCHEMA}, last_delivery date, original {original_type}"
        self._customers = KeyedTable(database, "customers", schema, ["customer_no"])
        self.folder = self._customers.folder

    def start_from(self, customers: DataFrame) -> None:
        """Run the initial load from the cleaned customer file.

        Any delivery takes precedence over these rows. Subsequent calls are no-ops.
        """
        initial_rows = customers.withColumns(
            {
                "last_delivery": F.lit(None).cast("date"),
                "original": F.struct(*CUSTOMER_ATTRIBUTES),
            }
        )
        self._customers.merge(_START, initial_rows, self._newest)

    def merge(self, batch_id: str, deliveries: DataFrame) -> None:
        """Upsert raw delivered rows, ignoring those without a customer number or email."""
        null_original = F.when(F.lit(False), F.struct(*CUSTOMER_ATTRIBUTES))
        updates = filter_complete_customers(deliveries).withColumns(
            {"last_delivery": F.col("delivery_date"), "original": null_original}
        )
        self._customers.merge(f"delivery {batch_id}", updates, self._newest)

    def read(self) -> DataFrame:
        """Return the current rows with an ``outcome`` relative to the initial load: inserted, updated or unchanged."""
        original = F.col("original")
        outcome = (
            F.when(original.isNull(), "inserted")
            .when(original == F.struct(*CUSTOMER_ATTRIBUTES), "unchanged")
            .otherwise("updated")
        )
        return self._customers.read().withColumn("outcome", outcome).drop("original")

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        latest_record = first_row(
            [*CUSTOMER_ATTRIBUTES, "last_delivery"],
            prefer=[-F.unix_date("last_delivery")],
        )
        merged = rows.groupBy("customer_no").agg(
            latest_record.alias("winner"), F.max("original").alias("original")
        )
        return merged.select("customer_no", "winner.*", "original")


def customer_history(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null bound is open-ended. The cleaned customer file supplies the initial versions, whose ``valid_from``
    is null. A delivery that changes no attributes does not create a version.
    """
    initial_versions = customers.withColumn("valid_from", F.lit(None).cast("date"))
    updates = dedup_by_key(
        filter_complete_customers(deliveries), ["customer_no", "delivery_date"]
    )
    versions = initial_versions.unionByName(
        updates.withColumnRenamed("delivery_date", "valid_from")
    )

    # A customer has at most one version per calendar day, so the window partitions stay small.
    window = Window.partitionBy("customer_no").orderBy(F.asc_nulls_first("valid_from"))
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    changes = versions.withColumn(
        "changed", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    ).filter("changed")
    history = changes.select(
        "customer_no",
        F.row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )
    return history.withColumn("is_current", F.col("valid_to").isNull())


def compute_sales_by_country_at_sale_time(star: Star, history: DataFrame) -> DataFrame:
    """Compute yearly totals by the customer's country as of the sale date (null if unknown)."""
    daily_totals = star.lines.groupBy("customer_no", "sold_on").agg(*line_totals())
    country_history = history.select("customer_no", "valid_from", "country_id")
    sales_with_country = as_of_join(
        daily_totals, country_history, ["customer_no"], "sold_on", "valid_from"
    )
    agg_exprs = sum_columns("total_sales", "total_quantity")
    yearly_totals = sales_with_country.groupBy(
        date_part(F.col("sold_on"), "year"), "country_id"
    ).agg(*agg_exprs)
    return (
        lookup(yearly_totals, star.countries, "country_id")
        .groupBy("year", "country")
        .agg(*agg_exprs)
    )
