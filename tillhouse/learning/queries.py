"""Model queries over a directory of extracts. By default, predictions cover the last complete half year of data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import compute_rfm_measures
from tillhouse.learning import outlook, recommend, seasons, segments, unusual
from tillhouse.operators.reshaping import decimals_to_double
from tillhouse.plans.extracts import EXTRACT_DATE
from tillhouse.plans.marts import monthly_sales
from tillhouse.plans.star import Star

CUTOFF = date(2023, 7, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, report_date: date = EXTRACT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value, numbered by ascending sales."""
    measures = compute_rfm_measures(
        Star.from_extracts(spark, data_dir).dated_lines, report_date
    )
    return decimals_to_double(segments.assign_customer_segments(measures))


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's probability of making no purchase in the next six months, and the actual outcome."""
    return outlook.churn_scores(Star.from_extracts(spark, data_dir).dated_lines, cutoff)


def forecast_customer_value(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual sales for the next six months."""
    return decimals_to_double(
        outlook.forecast_customer_value(
            Star.from_extracts(spark, data_dir).dated_lines, cutoff
        )
    )


def forecast_monthly_sales(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each country's predicted and actual monthly sales for the next six months."""
    return decimals_to_double(
        seasons.forecast_monthly_sales(
            monthly_sales(Star.from_extracts(spark, data_dir)), cutoff
        )
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased."""
    return recommend.recommend_products(
        Star.from_extracts(spark, data_dir).dated_lines, cutoff
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose size, prices or product mix are anomalous for the customer."""
    return decimals_to_double(
        unusual.detect_anomalous_orders(Star.from_extracts(spark, data_dir).lines)
    )
