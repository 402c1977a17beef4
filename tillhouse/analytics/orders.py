"""Order analytics per country: exact statistics, approximate quantiles and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ceil_div, ratio
from tillhouse.operators.ranking import GROUP_ROWS, exact_percentiles, with_row_number
from tillhouse.plans.star import ORDER_KEY, Star


def aggregate_orders_with_country(star: Star) -> DataFrame:
    """Return one row per order with ``line_count``, ``order_value`` and the customer's country (null if unknown)."""
    orders = star.lines.groupBy(*ORDER_KEY).agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("order_value")
    )
    return star.with_country(orders)


def compute_order_value_statistics(orders: DataFrame) -> DataFrame:
    """Compute order count, mean line count, and the mean and exact p50, p90, p99 and max order value per country."""
    value_counts = orders.groupBy("country", "order_value").agg(
        F.count("*").alias("count"),
        F.sum("line_count").alias("lines"),
        F.sum("order_value").alias("sales"),
    )
    percentiles = {
        "median_value": 50,
        "p90_value": 90,
        "p99_value": 99,
        "max_value": 100,
    }
    mean_exprs = [
        ratio(F.sum("lines"), F.sum("count")).alias("mean_lines"),
        ratio(F.sum("sales"), F.sum("count")).alias("mean_value"),
    ]
    stats = exact_percentiles(
        value_counts, ["country"], "order_value", percentiles, also=mean_exprs
    )
    return stats.select(
        "country",
        F.col(GROUP_ROWS).alias("total_orders"),
        "mean_lines",
        "mean_value",
        *percentiles
    )


def approx_order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate order value percentiles per country using mergeable sketches, avoiding a sort.

    Each estimate is an actual order value whose rank is off by at most ``rank_error`` times the country's order count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("order_value").cast("double"), probabilities, round(1 / rank_error)
    )
    country_stats = orders.groupBy("country").agg(
        F.count("*").alias("total_orders"), quantiles.alias("order_value")
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "order_value")
    )
    return country_stats.select("country", "total_orders", exploded_quantiles).select(
        "country", "percentile", "total_orders", "order_value"
    )


def sample_orders(orders: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Return a stratified sample of exactly ``ceil(n / one_in)`` orders per country, with a sampling ``weight``.

    Orders are selected by a hash of their key, so the sample is deterministic for a given input and seed.
    """
    ranked = with_row_number(
        orders,
        ["country"],
        [F.xxhash64(F.lit(seed), *ORDER_KEY), *map(F.col, ORDER_KEY)],
    )
    sample_size = ceil_div(F.col(GROUP_ROWS), one_in)
    return ranked.filter(F.col("row_no") <= sample_size).select(
        "country",
        *ORDER_KEY,
        "line_count",
        "order_value",
        ratio(F.col(GROUP_ROWS), sample_size).alias("weight")
    )
