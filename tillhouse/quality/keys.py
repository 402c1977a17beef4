"""Checks for orphan foreign keys in sales and duplicate keys in dimension sources."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.reshaping import union_by_name
from tillhouse.plans.marts import sum_columns
from tillhouse.plans.star import Star


class Dimension(NamedTuple):
    """A dimension's source, key column and required column. Cleaning drops rows where the latter is null."""

    name: str
    source: str
    key: str
    required: str


DIMENSIONS = (
    Dimension("customer", "customers", "customer_no", "email"),
    Dimension("product", "products", "product_no", "product_name"),
    Dimension("country", "countries", "country_id", "country_name"),
)

_KEY_COLUMNS = ["dimension", "key_value"]


def summarize_key_usage(star: Star) -> DataFrame:
    """Aggregate line count and sales for each customer key and product key in a single scan of the fact table."""
    lines = star.lines.select(
        F.col("customer_no").alias("customer"),
        F.col("product_no").alias("product"),
        "amount",
    )
    by_key = lines.unpivot("amount", ["customer", "product"], *_KEY_COLUMNS).groupBy(
        *_KEY_COLUMNS
    )
    return by_key.agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("total_sales")
    )


def orphan_keys(read_source: Callable[[str], DataFrame]) -> DataFrame:
    """Find keys referenced by sales but missing from their dimension, with the affected line count and sales.

    ``cause`` is ``incomplete`` if the source has the key but cleaning dropped it, otherwise ``absent``.
    """
    star = Star.from_sources(read_source)
    # Sales with a matching customer transitively reference that customer's country.
    country_key = F.struct(
        F.lit("country").alias("dimension"),
        F.col("country_id").cast("string").alias("key_value"),
    )
    country_refs = star.customers.select(
        F.lit("customer"), "customer_no", country_key
    ).toDF(*_KEY_COLUMNS, "onward")
    referenced_keys = (
        summarize_key_usage(star)
        .join(country_refs, _KEY_COLUMNS, "left")
        .withColumn("needed", F.coalesce("onward", F.struct(*_KEY_COLUMNS)))
        .filter(F.col("needed.key_value").isNotNull())
        .groupBy("needed.dimension", "needed.key_value")
        .agg(*sum_columns("line_count", "total_sales"))
    )
    complete_versions = F.col("complete_versions")
    cause = F.when(complete_versions.isNull(), "absent").when(
        complete_versions == 0, "incomplete"
    )
    classified_keys = referenced_keys.join(
        _count_source_keys(read_source), _KEY_COLUMNS, "left"
    ).select(
        "dimension",
        F.col("key_value").alias("missing_key"),
        cause.alias("cause"),
        "line_count",
        "total_sales",
    )
    return classified_keys.filter(F.col("cause").isNotNull())


def dimension_conflicts(read_source: Callable[[str], DataFrame]) -> DataFrame:
    """Find duplicate keys in dimension sources. ``conflict`` is true if deduplication would lose information."""
    duplicate_keys = _count_source_keys(read_source).filter(F.col("row_count") >= 2)
    return duplicate_keys.withColumn("conflict", F.col("complete_versions") >= 2)


def _count_source_keys(read_source: Callable[[str], DataFrame]) -> DataFrame:
    """Count total, distinct and distinct complete source rows per dimension and key."""

    def count_rows_by_key(dimension: Dimension) -> DataFrame:
        raw = read_source(dimension.source).filter(F.col(dimension.key).isNotNull())
        versions = raw.groupBy(*raw.columns).count()
        group_keys = [
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).cast("string").alias("key_value"),
        ]
        return versions.groupBy(*group_keys).agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.count(dimension.required).alias("complete_versions"),
        )

    return union_by_name(*map(count_rows_by_key, DIMENSIONS))
