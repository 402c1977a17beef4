"""Checks for valid order lines that still distort the marts: duplicates, late-arriving data and price outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_part, month_start
from tillhouse.functions.numbers import line_amount, ratio, sum_or_zero, to_unit_price
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import GROUP_ROWS, exact_percentiles
from tillhouse.plans.star import sale_lines

# A price is an outlier if it is more than OUTLIER_FACTOR times above or below its product's median. A product
# needs at least MIN_PRICED_LINES lines for its median to be used.
OUTLIER_FACTOR = 5
MIN_PRICED_LINES = 5

_DUPLICATE_KEY_COLUMNS = (
    "transaction_no",
    "sale_date",
    "product_no",
    "customer_no",
    "quantity",
    "price",
)


def repeated_sale_lines(fact: DataFrame) -> DataFrame:
    """Return each group of duplicate fact rows with its delivery date range and the excess sales it causes."""
    groups = fact.groupBy(*_DUPLICATE_KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        # The set holds at most one entry per date, and a distinct count would shuffle all lines a second time.
        F.size(F.collect_set("delivery_date")).cast("bigint").alias("deliveries"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )
    excess_sales = line_amount(F.col("quantity"), F.col("price")) * (
        F.col("copies") - 1
    )
    return groups.filter(F.col("copies") >= 2).withColumn("excess_sales", excess_sales)


def late_arrivals(lines: DataFrame, allowed_lag_days: int = 7) -> DataFrame:
    """Count undated, future-dated and late lines per delivery, and the months affected by the late lines."""
    lag_days = F.datediff("delivery_date", "sold_on")
    is_late = lag_days > allowed_lag_days
    return lines.groupBy("delivery_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("sold_on").isNull()).alias("undated_lines"),
        F.count_if(lag_days < 0).alias("future_lines"),
        F.count_if(is_late).alias("late_lines"),
        sum_or_zero(F.col("amount"), where=is_late).alias("late_sales"),
        F.count_distinct(F.when(is_late, month_start(F.col("sold_on")))).alias(
            "late_months"
        ),
        F.max(lag_days).alias("max_lag_days"),
    )


def monthly_restatements(dated_lines: DataFrame) -> DataFrame:
    """Return the sales each delivery added to a month and the cumulative share of that month's current total.

    ``days_after_month`` is the number of days from month end to the delivery, so a positive value marks a
    restatement of a month that had already ended.
    """
    changes = dated_lines.groupBy(
        F.last_day("sold_on").alias("month_end"), "delivery_date"
    ).agg(F.count("*").alias("added_lines"), F.sum("amount").alias("added_sales"))
    month_window = Window.partitionBy("month_end")
    cumulative_sales = F.sum("added_sales").over(month_window.orderBy("delivery_date"))
    return changes.select(
        date_part(F.col("month_end"), "year"),
        date_part(F.col("month_end"), "month"),
        "delivery_date",
        F.datediff("delivery_date", "month_end").alias("days_after_month"),
        "added_lines",
        "added_sales",
        cumulative_sales.alias("reported_sales"),
        ratio(cumulative_sales, F.sum("added_sales").over(month_window)).alias(
            "completeness"
        ),
    )


def price_outliers(fact: DataFrame) -> DataFrame:
    """Return lines priced more than ``OUTLIER_FACTOR`` times above or below their product's exact median price."""
    price = to_unit_price(F.col("price"))
    outliers = salted_lookup(fact, _median_prices(fact), "product_no", "inner").filter(
        _is_outlier(price)
    )
    amount = line_amount(F.col("quantity"), F.col("price")).alias("amount")
    return outliers.select(
        "transaction_no",
        "product_no",
        "customer_no",
        "quantity",
        price.alias("price"),
        "median_price",
        amount,
    )


def monthly_sales_corrections(sales_and_returns: DataFrame) -> DataFrame:
    """Compute monthly sales corrected for duplicates, price outliers and returns.

    Three adjustments, applied in order, reconcile ``reported_sales`` to ``corrected_sales``: lines are deduplicated,
    outlier prices are replaced with the product's median, and returns, corrected the same way, are deducted in the
    month of the return.
    """
    quantity = F.col("quantity")
    price = to_unit_price(F.col("price"))
    is_sale = quantity > 0
    deduplicated = sale_lines(
        sales_and_returns.groupBy(*_DUPLICATE_KEY_COLUMNS).agg(
            F.count("*").alias("copies")
        )
    )
    lines = lookup(
        deduplicated, _median_prices(sales_and_returns.filter(is_sale)), "product_no"
    )
    amount = F.col("amount")
    copies = F.col("copies")
    corrected_amount = F.col("fair")
    lines = lines.withColumn(
        "fair",
        F.when(_is_outlier(price), quantity * F.col("median_price")).otherwise(amount),
    )
    return lines.groupBy(
        date_part(F.col("sold_on"), "year"), date_part(F.col("sold_on"), "month")
    ).agg(
        sum_or_zero(amount * copies, where=is_sale).alias("reported_sales"),
        sum_or_zero(amount * (1 - copies), where=is_sale).alias("copies_effect"),
        sum_or_zero(corrected_amount - amount, where=is_sale).alias("prices_effect"),
        sum_or_zero(corrected_amount, where=~is_sale).alias("returns_effect"),
        F.sum(corrected_amount).alias("corrected_sales"),
    )


def _median_prices(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy(
        "product_no", to_unit_price(F.col("price")).alias("price")
    ).count()
    medians = exact_percentiles(counts, ["product_no"], "price", {"median_price": 50})
    return materialize(
        medians.filter(F.col(GROUP_ROWS) >= MIN_PRICED_LINES).drop(GROUP_ROWS)
    )


def _is_outlier(price: Column) -> Column:
    median = F.col("median_price")
    return (price > median * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR < median)
