"""Reconcile the stored ranking and marts against the stored fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TYPE, sum_or_zero
from tillhouse.operators.reshaping import decimals_to_double, union_by_name
from tillhouse.plans.gold import CUSTOMER_MART, MONTHLY_MART, YEARLY_MART, Sink
from tillhouse.plans.silver import RANKING_TABLE
from tillhouse.plans.star import Star
from tillhouse.sources.catalog import CatalogDatabase

# Relative tolerance. Published totals are doubles, so their sums may differ slightly from the fact table's.
TOLERANCE = 1e-9


def reconcile_marts(silver: CatalogDatabase, sink: Sink) -> DataFrame:
    """Return each stored table's sales by country, with a ``balanced`` flag showing whether they reconcile.

    The yearly and monthly marts intentionally exclude sales without a country; the other tables include all sales.
    """
    star = Star(silver.read_table)
    customer_totals = star.lines.groupBy("customer_no").agg(
        F.sum("amount").alias("total_sales"),
        sum_or_zero(F.col("amount"), where=F.col("sold_on").isNull()).alias(
            "undated_sales"
        ),
    )
    fact = star.with_country(customer_totals).withColumnRenamed(
        "total_sales", "fact_sales"
    )
    tables_by_metric = {
        "ranking_sales": silver.read_table(RANKING_TABLE).withColumnRenamed(
            "country_name", "country"
        ),
        "yearly_sales": sink.read_table(YEARLY_MART),
        "monthly_sales": sink.read_table(MONTHLY_MART),
        "customer_sales": star.with_country(sink.read_table(CUSTOMER_MART)),
    }
    metrics = union_by_name(
        fact.unpivot("country", ["fact_sales", "undated_sales"], "figure", "sales"),
        *(
            table.select(
                "country",
                F.lit(name).alias("figure"),
                F.col("total_sales").cast(MONEY_TYPE).alias("sales"),
            )
            for name, table in tables_by_metric.items()
        ),
    )
    metric_names = ["fact_sales", "undated_sales", *tables_by_metric]
    totals = metrics.groupBy("country").agg(
        *(
            sum_or_zero(F.col("sales"), where=F.col("figure") == name).alias(name)
            for name in metric_names
        )
    )
    fact_sales = F.col("fact_sales")
    known_country_sales = F.when(F.col("country").isNotNull(), fact_sales).otherwise(
        0.0
    )
    is_balanced = (
        _is_within_tolerance("ranking_sales", fact_sales)
        & _is_within_tolerance("customer_sales", fact_sales)
        & _is_within_tolerance("yearly_sales", known_country_sales)
        & _is_within_tolerance("monthly_sales", known_country_sales)
    )
    return decimals_to_double(totals).withColumn("balanced", is_balanced)


def _is_within_tolerance(metric: str, expected: Column) -> Column:
    return F.abs(F.col(metric) - expected) <= TOLERANCE * F.abs(expected)
