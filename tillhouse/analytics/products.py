"""Product analytics: ABC classification, price history, dormant products, best sellers and near-duplicate names."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import with_running_total
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.plans.star import Star

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def classify_products_abc(lines: DataFrame) -> DataFrame:
    """Rank sold products by descending sales and add their cumulative sales share and ABC class."""
    totals = lines.groupBy("product_no").agg(F.sum("amount").alias("total_sales"))
    running_totals = with_running_total(
        totals, [], [F.desc("total_sales"), F.col("product_no")], "total_sales"
    )
    grand_total = F.col("group_total")
    preceding_sales_x100 = (F.col("running_total") - F.col("total_sales")) * 100
    abc_class = (
        F.when(preceding_sales_x100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_sales_x100 < grand_total * CLASS_B_PERCENT, "B")
        .when(grand_total > 0, "C")
    )
    share = ratio(F.col("running_total"), grand_total)
    return running_totals.select(
        "product_no",
        "row_no",
        "total_sales",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_product_price_history(dated_lines: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days with the same daily price into periods (gaps and islands).

    The daily price is the mode of that day's line prices, the lowest on a tie. Days without sales do not end a period.
    """
    price_counts = dated_lines.groupBy("product_no", "sold_on", "price").count()
    daily_prices = price_counts.groupBy("product_no", "sold_on").agg(
        F.min_by("price", F.struct(-F.col("count"), "price")).alias("price")
    )
    day_window = Window.partitionBy("product_no").orderBy("sold_on")
    changes = daily_prices.withColumn(
        "changed", ~F.col("price").eqNullSafe(F.lag("price").over(day_window))
    )
    periods = changes.withColumn(
        "period_no", F.count_if("changed").over(day_window).cast("int")
    )
    return periods.groupBy("product_no", "period_no", "price").agg(
        F.min("sold_on").alias("first_day"),
        F.max("sold_on").alias("last_day"),
        F.count("*").alias("selling_days"),
    )


def dormant_products(
    star: Star, report_date: date, max_idle_days: int = 180
) -> DataFrame:
    """Return products that, as of ``report_date``, never sold or last sold more than ``max_idle_days`` days ago."""
    lines = star.dated_lines.filter(F.col("sold_on") <= report_date)
    last_sales = lines.groupBy("product_no").agg(F.max("sold_on").alias("last_sold_on"))
    products = star.products.join(last_sales, "product_no", "left")
    with_idle_days = products.withColumn(
        "idle_days", F.datediff(F.lit(report_date), "last_sold_on")
    )
    return with_idle_days.filter(
        F.col("idle_days").isNull() | (F.col("idle_days") > max_idle_days)
    )


def approx_best_sellers(fact: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters in one pass: all products on at least ``min_share`` of lines, and none below 80% of that.

    Each input partition builds a fixed-size frequent-items sketch, and the estimates for its top items are
    summed by product across partitions. As a share of the lines, a sketch overcounts by at most
    3.5 / (items tracked) and never omits a product whose share is more than twice that bound.
    """
    error = min_share / 15
    sketch = F.call_function(
        "approx_top_k",
        "product_no",
        F.lit(math.ceil(1 / error)),
        F.lit(math.ceil(3.5 / error)),
    )
    partitions = fact.withColumn("split", F.spark_partition_id()).groupBy("split")
    partitions = materialize(
        partitions.agg(sketch.alias("leaders"), F.count("*").alias("lines"))
    )
    total_lines = partitions.agg(sum_or_zero(F.col("lines"))).first()[0]
    candidates = partitions.select(F.inline("leaders").alias("product_no", "lines"))
    estimates = candidates.groupBy("product_no").agg(
        F.sum("lines").alias("estimated_lines")
    )
    best_sellers = estimates.filter(
        F.col("estimated_lines") >= (min_share - 2 * error) * total_lines
    )
    return best_sellers.withColumn("total_lines", F.lit(total_lines).cast("bigint"))


def find_similar_product_names(
    products: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Return pairs of near-duplicate names with their product counts, ignoring ASCII case and extra spaces."""
    normalized_name = F.trim(
        F.regexp_replace(ascii_lower(F.col("product_name")), " +", " ")
    )
    name_counts = products.groupBy(normalized_name.alias("name")).agg(
        F.count("*").alias("products")
    )
    return find_similar_texts(name_counts, "name", min_similarity).select(
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        "similarity",
        F.col("a.products").alias("products_a"),
        F.col("b.products").alias("products_b"),
    )
