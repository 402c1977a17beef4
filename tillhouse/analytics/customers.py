"""Customer analytics: rankings, RFM scores, cohort retention, active counts and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part, month_start, months_apart
from tillhouse.functions.numbers import MONEY_TYPE, ratio, sum_or_zero
from tillhouse.functions.text import ascii_lower, display_name
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import exact_percentiles, top_ranked
from tillhouse.plans.marts import customer_lifetime_value
from tillhouse.plans.star import Star

RFM_MEASURES = ("recency_days", "total_orders", "total_sales")

# HyperLogLog sketches with 2^14 registers: at most 8 kB each, with a standard error of 0.8%.
_SKETCH_BITS = 14


def get_top_customers_by_country(star: Star, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by sales per country, including ties, with their share of country sales."""
    name = display_name(F.col("last_name"), F.col("first_name")).alias("name")
    customers = star.with_customer(customer_lifetime_value(star.lines))
    customers = materialize(
        customers.select("country", "customer_no", name, "total_orders", "total_sales")
    )
    country_totals = customers.groupBy("country").agg(
        F.sum("total_sales").alias("country_sales")
    )
    top_customers = lookup(
        top_ranked(customers, ["country"], [F.desc("total_sales")], k),
        country_totals,
        "country",
    )
    share = ratio(F.col("total_sales"), F.col("country_sales"))
    return top_customers.select(
        *customers.columns, share.alias("country_share"), "rank"
    )


def compute_rfm_measures(dated_lines: DataFrame, report_date: date) -> DataFrame:
    """Compute each customer's days since last purchase, order count and total sales as of ``report_date``."""
    by_customer = dated_lines.filter(F.col("sold_on") <= report_date).groupBy(
        "customer_no"
    )
    return by_customer.agg(
        F.datediff(F.lit(report_date), F.max("sold_on")).alias("recency_days"),
        F.count_distinct("transaction_no").alias("total_orders"),
        F.sum("amount").alias("total_sales"),
    )


def compute_rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the share of customers who rank strictly lower; ties share a score.

    The score is 1 plus the number of exact quintile thresholds exceeded, so only distinct values are sorted.
    """
    customers = materialize(measures)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("total_orders"),
        "m_score": F.col("total_sales"),
    }
    values = customers.select(
        *(
            metric.cast(MONEY_TYPE).alias(score_col)
            for score_col, metric in metrics.items()
        )
    )
    value_counts = (
        values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    percentiles = {f"p{percentile}": percentile for percentile in (20, 40, 60, 80)}
    quintiles = exact_percentiles(value_counts, ["score"], "merit", percentiles).select(
        "score", F.array(*percentiles)
    )
    # Safe to collect: one row of four thresholds per score.
    thresholds = dict(quintiles.collect())
    return customers.withColumns(
        {
            score_col: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score_col, [])
                ),
                F.lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )


def compute_cohort_retention(dated_lines: DataFrame) -> DataFrame:
    """Compute retention and cumulative sales per customer by first-purchase month and cohort age in months."""
    activity = dated_lines.groupBy(
        "customer_no", month_start(F.col("sold_on")).alias("month")
    )
    activity = activity.agg(F.sum("amount").alias("sales"))
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_no"))
    )
    cohort_age = months_apart(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    cohort_totals = activity.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio(F.col("active_customers"), cohort_size).alias("retention"),
        "total_sales",
        ratio(F.sum("total_sales").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def resolve_customer_identities(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Cluster customer numbers linked directly or transitively by email address, and sum sales per cluster.

    ``accounts`` holds raw ``customer_no`` and ``email`` rows. Addresses must contain ``@`` and are matched
    after trimming and ASCII lowercasing. The cluster ID is the smallest customer number in the cluster.
    """
    address = F.when(F.col("email").contains("@"), ascii_lower(F.trim("email"))).alias(
        "address"
    )
    emails = materialize(
        accounts.filter(F.col("customer_no").isNotNull())
        .select("customer_no", address)
        .distinct()
    )
    # Link only to the smallest customer number per address, so a placeholder address cannot create O(n^2) edges.
    valid_emails = emails.filter(F.col("address").isNotNull())
    groups = valid_emails.groupBy("address").agg(
        F.min("customer_no").alias("b"), F.count("*").alias("users")
    )
    edges = lookup(
        valid_emails.withColumnRenamed("customer_no", "a"),
        groups.filter("users > 1"),
        "address",
        "inner",
    )
    clusters = connected_components(edges).withColumnRenamed("node", "customer_no")

    sales = lines.groupBy("customer_no").agg(F.sum("amount").alias("sales"))
    members = (
        emails.select("customer_no").distinct().join(clusters, "customer_no", "left")
    )
    members = members.select(
        "customer_no", F.coalesce("component", "customer_no").alias("cluster_no")
    )
    members = materialize(members.join(sales, "customer_no", "left"))
    cluster_totals = members.groupBy("cluster_no").agg(
        F.count("*").alias("cluster_size"),
        sum_or_zero(F.col("sales")).alias("cluster_sales"),
    )
    return lookup(members.drop("sales"), cluster_totals, "cluster_no")


def build_monthly_customer_sketches(star: Star) -> DataFrame:
    """Return the line count and a mergeable HyperLogLog ``sketch`` of customers per country and month."""
    month_cols = [
        date_part(F.col("sold_on"), "year"),
        date_part(F.col("sold_on"), "month"),
    ]
    buyers = star.with_known_country(
        star.dated_lines.groupBy("customer_no", *month_cols).count()
    )
    # Hash first: the sketch skips empty strings, but an empty customer number still counts as a customer.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_no"), _SKETCH_BITS)
    return buyers.groupBy("country", "year", "month").agg(
        F.sum("count").alias("line_count"), sketch.alias("sketch")
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct customers per country from sketches. Yearly rows have a null month."""
    month_key = ["country", "year", "month"]
    return sketches.groupingSets([month_key, ["country", "year"]], *month_key).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
    )
